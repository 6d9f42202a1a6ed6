-- The ten facilities with the lowest order-level fill rate (at least ten orders).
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
), ranked AS (
  SELECT o.*, c.txn_id AS claim_txn_id, c.claim_id, c.service_date AS claim_service_date,
         c.procedure_code AS claim_code,
         row_number() OVER (PARTITION BY o.rid ORDER BY c.service_date, c.txn_id) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM orders) o
  LEFT JOIN claims c
    ON c.link_key = o.link_key AND c.service_date BETWEEN o.order_day AND o.order_day + INTERVAL 180 DAY
), firsts AS (
  SELECT order_number, order_day, link_key, facility_state, facility_name, provider_name, claim_txn_id, claim_id,
         claim_service_date, claim_code, date_diff('day', order_day, claim_service_date)::INTEGER AS days_to_claim,
         CASE WHEN claim_txn_id IS NULL THEN 0 ELSE 1 END AS matched
  FROM ranked WHERE rn = 1
), byf AS (SELECT facility_state, facility_name, count(*) AS orders, sum(matched) AS matched,
                CASE WHEN count(*) > 0 THEN ((20000 * (sum(matched)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS match_rate_pct FROM firsts GROUP BY facility_state, facility_name),
r AS (SELECT *, row_number() OVER (ORDER BY match_rate_pct ASC NULLS FIRST, orders DESC,
                                   facility_state ASC NULLS FIRST, facility_name ASC NULLS FIRST) AS rk
      FROM byf WHERE orders >= 10)
SELECT rk::INTEGER AS review_rank, facility_state, facility_name, orders::BIGINT AS orders, matched::BIGINT AS matched,
       match_rate_pct FROM r WHERE rk <= 10
