-- Days that orders spend in each status before the next one, per vendor.
WITH v AS (
  SELECT order_id, load_date, order_status, vendor_id FROM staged_orders
  WHERE load_date <= TIMESTAMP '2026-07-01 12:00:00' AND order_status IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY order_id, load_date ORDER BY order_status DESC, vendor_id DESC NULLS LAST) = 1
), runs AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date)
          - row_number() OVER (PARTITION BY order_id, order_status ORDER BY load_date) AS run FROM v
), stays AS (
  SELECT order_id, order_status, min(load_date) AS since, arg_min(coalesce(vendor_id, ''), load_date) AS vendor
  FROM runs GROUP BY order_id, order_status, run
), spans AS (
  SELECT s.*, n.order_status AS next_status, coalesce(n.since, TIMESTAMP '2026-07-01 12:00:00') AS until
  FROM stays s ASOF LEFT JOIN stays n ON s.order_id = n.order_id AND s.since < n.since
)
SELECT nullif(vendor, '') AS vendor_id, order_status, next_status, count(*) AS stays,
       quantile_cont(floor(date_diff('second', since, until) / 86400.0), 0.5) AS median_days,
       quantile_cont(floor(date_diff('second', since, until) / 86400.0), 0.9) AS p90_days
FROM spans WHERE next_status IS NOT NULL OR order_status NOT IN ('Delivered', 'Cancelled', 'Denied')
GROUP BY ALL
