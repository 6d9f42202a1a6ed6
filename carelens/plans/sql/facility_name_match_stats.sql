-- Pairs of order-side and billing-side facility rows agreeing under six name rules.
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
),
ee AS (SELECT DISTINCT name, facility_state, dme_order_count FROM e),
dd AS (SELECT DISTINCT facility, state, dme_claim_count FROM d),
p AS (SELECT * FROM ee CROSS JOIN dd)
SELECT count(*)::BIGINT AS total_pairs,
       count(*) FILTER (WHERE name = facility)::BIGINT AS exact,
       count(*) FILTER (WHERE upper(name) = upper(facility))::BIGINT AS case_insensitive,
       count(*) FILTER (WHERE upper(trim(name)) = upper(trim(facility)))::BIGINT AS normalized,
       count(*) FILTER (WHERE strpos(upper(name), upper(facility)) > 0 OR strpos(upper(facility), upper(name)) > 0)::BIGINT AS contains,
       count(*) FILTER (WHERE name = facility AND facility_state = state)::BIGINT AS exact_state,
       count(*) FILTER (WHERE upper(trim(name)) = upper(trim(facility)) AND facility_state = state)::BIGINT AS normalized_state
FROM p
