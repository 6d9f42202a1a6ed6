-- Order-side facilities without a same-state normalized-name match, with best containment candidate.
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
k AS (SELECT * FROM e WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.state = e.facility_state
        AND upper(trim(d.facility)) = upper(trim(e.name)))),
c AS (SELECT k.facility_id, d.facility,
             row_number() OVER (PARTITION BY k.facility_id ORDER BY d.dme_claim_count DESC, d.location_key) AS rn
      FROM k JOIN d ON d.state = k.facility_state
       AND (strpos(upper(k.name), upper(d.facility)) > 0 OR strpos(upper(d.facility), upper(k.name)) > 0))
SELECT k.facility_id, k.name, k.facility_state, k.dme_order_count::BIGINT AS dme_order_count,
       k.unique_patients::BIGINT AS unique_patients, c.facility AS potential_dw_match,
       CASE WHEN sum(k.dme_order_count) OVER () > 0 THEN ((20000 * (k.dme_order_count) + (sum(k.dme_order_count) OVER ())) // (2 * (sum(k.dme_order_count) OVER ()))) / 100.0 END AS pct_of_total_orders
FROM k LEFT JOIN c ON c.facility_id = k.facility_id AND c.rn = 1
