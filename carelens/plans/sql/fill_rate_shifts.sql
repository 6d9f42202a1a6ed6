-- Each state's order months against the same month a year earlier, over 36 months of orders and claims.
WITH orders AS (
  SELECT f.facility_state, f.facility_state || '_' || p.mrn AS link_key, try_strptime(substr(o.order_date, 1, 10), '%Y-%m-%d')::DATE AS order_day
  FROM order_log o LEFT JOIN patient p ON p.patient_id = o.patient_id LEFT JOIN facility f ON f.facility_id = o.facility_id
  WHERE o.order_type = 'DMEPOS' AND regexp_full_match(substr(o.order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
), claims AS (
  SELECT l.state || '_' || d.patient_number AS link_key, c.service_date
  FROM claim_txn c JOIN dim_procedure r USING (procedure_key) JOIN dim_location l USING (location_key) JOIN dim_patient d USING (patient_key)
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2023-07-01'
    AND (r.procedure_code LIKE 'E%' OR (r.procedure_code LIKE 'L%' AND r.procedure_code <> 'L8680'))
), keyed AS (
  SELECT o.*, EXISTS (SELECT 1 FROM claims c WHERE c.link_key = o.link_key AND c.service_date BETWEEN o.order_day AND o.order_day + 90) AS hit
  FROM orders o WHERE order_day > DATE '2023-07-01' AND last_day(order_day) <= DATE '2026-07-01' - 90
), m AS (
  SELECT facility_state, date_trunc('month', order_day)::DATE AS order_month, count(*) AS orders, count(*) FILTER (WHERE hit) AS filled
  FROM keyed GROUP BY ALL
), b AS (
  SELECT m.*, y.orders AS prior_orders, y.filled AS prior_filled, (m.filled + y.filled) / (m.orders + y.orders) AS p
  FROM m JOIN m y ON y.facility_state IS NOT DISTINCT FROM m.facility_state AND y.order_month + INTERVAL 1 YEAR = m.order_month
), z AS (
  SELECT *, CASE WHEN p > 0 AND p < 1 THEN (filled / orders - prior_filled / prior_orders)
                 / sqrt(p * (1 - p) * (1 / orders + 1 / prior_orders)) ELSE 0 END AS z FROM b
)
SELECT facility_state, order_month, orders, filled, prior_orders, prior_filled, z,
       CASE WHEN z <= -3 THEN 'drop' WHEN z >= 3 THEN 'rise' END AS shift FROM z
