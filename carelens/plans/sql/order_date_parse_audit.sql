-- Order-log date texts that cannot be read as a date, per order type.
WITH o AS (
  SELECT order_type, order_date,
         regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') IS NOT NULL AS ok,
         regexp_full_match(order_date, '\s*') AS blank
  FROM order_log
)
SELECT order_type, count(*)::BIGINT AS rows, count(*) FILTER (WHERE order_date IS NULL)::BIGINT AS null_dates,
       count(*) FILTER (WHERE blank)::BIGINT AS empty_dates,
       count(*) FILTER (WHERE order_date IS NOT NULL AND NOT blank AND NOT coalesce(ok, false))::BIGINT AS unparsable,
       CASE WHEN count(*) > 0 THEN ((20000 * (count(*) FILTER (WHERE ok)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS parse_pct
FROM o GROUP BY order_type
