-- Proposed crosswalk: same-state pairs by normalized name (High) or containment (Medium).
WITH e AS (
  SELECT f.facility_id, f.name, f.facility_state, f.address1, f.city, f.zip_code,
         count(DISTINCT o.order_number) AS dme_order_count, count(DISTINCT o.patient_id) AS unique_patients,
         min(o.od) AS first_order, max(o.od) AS last_order
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS od
        FROM order_log) o
  JOIN facility f ON f.facility_id = o.facility_id
  WHERE o.order_type = 'DMEPOS' AND o.od > DATE '2025-07-01'
  GROUP BY f.facility_id, f.name, f.facility_state, f.address1, f.city, f.zip_code
), d AS (
  SELECT l.location_key, l.facility, l.state, l.city, l.zip, l.region,
         count(DISTINCT c.claim_id) AS dme_claim_count, count(DISTINCT p.patient_number) AS unique_patients,
         min(c.service_date) AS first_service, max(c.service_date) AS last_service
  FROM claim_txn c
  JOIN dim_location l ON l.location_key = c.location_key
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_patient p ON p.patient_key = c.patient_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-07-01'
    AND (pr.procedure_code LIKE 'E%' OR (pr.procedure_code LIKE 'L%' AND pr.procedure_code <> 'L8680'))
  GROUP BY l.location_key, l.facility, l.state, l.city, l.zip, l.region
), prop AS (
  SELECT e.facility_id AS order_facility_id, e.name AS order_facility_name, e.facility_state AS order_state,
         e.dme_order_count::BIGINT AS dme_order_count, d.location_key AS dw_location_key, d.facility AS dw_facility_name,
         d.state AS dw_state, d.dme_claim_count::BIGINT AS dme_claim_count,
         CASE WHEN upper(trim(e.name)) = upper(trim(d.facility)) THEN 'High' ELSE 'Medium' END AS mapping_confidence,
         least(e.dme_order_count, d.dme_claim_count)::BIGINT AS potential_matches
  FROM e JOIN d ON e.facility_state = d.state
  WHERE upper(trim(e.name)) = upper(trim(d.facility))
     OR strpos(upper(e.name), upper(d.facility)) > 0 OR strpos(upper(d.facility), upper(e.name)) > 0
)
SELECT * FROM prop
