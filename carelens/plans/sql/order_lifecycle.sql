-- Orders per status and vendor from the latest version of each order, with lifecycle days
-- (versions tied on load date are ordered by status, order date, then the other columns, greatest first).
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, order_status DESC NULLS LAST,
                                 order_date DESC NULLS LAST, patient_id DESC NULLS LAST,
                                 mrn DESC NULLS LAST,
                                 facility_id DESC NULLS LAST,
                                 provider_id DESC NULLS LAST,
                                 order_type DESC NULLS LAST,
                                 category DESC NULLS LAST,
                                 code DESC NULLS LAST,
                                 quantity DESC NULLS LAST,
                                 rental_or_purchase DESC NULLS LAST,
                                 vendor_id DESC NULLS LAST,
                                 authorization_status DESC NULLS LAST,
                                 authorization_date DESC NULLS LAST,
                                 expected_delivery_date DESC NULLS LAST,
                                 actual_delivery_date DESC NULLS LAST) AS rn
    FROM staged_orders) WHERE rn = 1
)
SELECT order_status, vendor_id, count(*)::BIGINT AS orders,
       quantile_cont(floor(date_diff('second', order_date, authorization_date) / 86400.0), 0.5) AS median_days_to_auth,
       quantile_cont(floor(date_diff('second', order_date, actual_delivery_date) / 86400.0), 0.5) AS median_days_to_delivery,
       count(*) FILTER (WHERE expected_delivery_date < TIMESTAMP '2026-07-01 12:00:00' AND actual_delivery_date IS NULL
                        AND coalesce(order_status NOT IN ('Delivered', 'Cancelled', 'Denied'), true))::BIGINT AS overdue
FROM cur GROUP BY order_status, vendor_id
