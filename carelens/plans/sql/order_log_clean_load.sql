-- Distinct order-log rows with the parsed order day.
WITH d AS (SELECT DISTINCT * FROM order_log)
SELECT *, CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS order_day,
       CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
               THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d') END IS NOT NULL AS date_ok
FROM d
