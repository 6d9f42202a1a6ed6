-- Pair-level match rate per order state and facility, groups of at least ten rows.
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
         l.state || '_' || d.patient_number AS link_key, d.source_system_key, c.line_status
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-01-01'
    AND (pr.procedure_code LIKE 'E%' OR (pr.procedure_code LIKE 'L%' AND pr.procedure_code <> 'L8680'))
), pairs AS (
  SELECT o.*, c.service_date, c.txn_id, c.line_status, date_diff('day', o.order_day, c.service_date) AS days
  FROM orders o LEFT JOIN claims c
    ON c.link_key = o.link_key AND c.service_date BETWEEN o.order_day AND o.order_day + INTERVAL 180 DAY
)
SELECT facility_state, facility_name, count(*)::BIGINT AS total_orders, count(txn_id)::BIGINT AS matched_orders,
       CASE WHEN count(*) > 0 THEN ((20000 * (count(txn_id)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS match_rate_pct
FROM pairs GROUP BY facility_state, facility_name HAVING count(*) >= 10
