-- Orders of each month with a linked claim posted by the end of each later month.
WITH orders AS (
  SELECT o.order_number, o.od AS order_day, o.provider_name, f.facility_state, f.name AS facility_name, p.mrn,
         upper(trim(replace(replace(p.mrn, '-', ''), ' ', ''))) AS mrn_normalized,
         p.first_name || ' ' || p.last_name AS patient_name, f.facility_state || '_' || p.mrn AS link_key,
         p.source_system_key
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS od
        FROM order_log) o
  LEFT JOIN patient p ON p.patient_id = o.patient_id
  LEFT JOIN facility f ON f.facility_id = o.facility_id
  WHERE o.order_type = 'DMEPOS' AND o.od > DATE '2025-01-01'
), claims AS (
  SELECT c.txn_id, c.claim_id, c.service_date, d.patient_number,
         upper(trim(replace(replace(d.patient_number, '-', ''), ' ', ''))) AS mrn_normalized,
         l.state AS facility_state, l.facility AS facility_name, pr.procedure_code, d.source_system,
         l.state || '_' || d.patient_number AS link_key, d.source_system_key, c.posted_at
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-01-01'
    AND (pr.procedure_code LIKE 'E%' OR (pr.procedure_code LIKE 'L%' AND pr.procedure_code <> 'L8680'))
), numbered AS (SELECT row_number() OVER () AS rid, * FROM orders),
linked AS (
  SELECT o.rid, c.posted_at::DATE AS posted
  FROM numbered o JOIN claims c
    ON c.link_key = o.link_key AND c.service_date BETWEEN o.order_day AND o.order_day + INTERVAL 180 DAY
), aged AS (
  SELECT rid, date_trunc('month', order_day)::DATE AS order_month, age::INTEGER AS age,
         last_day(date_trunc('month', order_day)::DATE + to_months(age::INTEGER)) AS snapshot_day
  FROM numbered, range(0, 24) AS ages(age)
), flagged AS (
  SELECT *, EXISTS (SELECT 1 FROM linked l WHERE l.rid = aged.rid AND l.posted <= aged.snapshot_day) AS filled
  FROM aged WHERE snapshot_day < DATE '2026-07-01'
)
SELECT order_month, age, snapshot_day, count(*) AS orders, count(*) FILTER (filled) AS filled,
       ((20000 * count(*) FILTER (filled) + count(*)) // (2 * count(*))) / 100.0 AS fill_pct
FROM flagged GROUP BY order_month, age, snapshot_day
