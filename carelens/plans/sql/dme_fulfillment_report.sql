-- Nightly report result: ordered and filled flags per state, facility, provider, patient name and number.
WITH d AS (WITH r1 AS (WITH o AS (
  SELECT ol.*,
         CASE WHEN regexp_full_match(substr(ol.order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(ol.order_date, 1, 10), '%Y-%m-%d')::DATE END AS od
  FROM order_log ol
), j AS (
  SELECT f.facility_state || '_' || p.mrn AS link_key, f.facility_state, f.name AS facility_name,
         o.provider_name, p.mrn, p.first_name || ' ' || p.last_name AS patient_name,
         p.preferred_phone_number, p.preferred_phone, p.ok_to_leave_detailed_message,
         o.order_number, o.order_name, o.order_date
  FROM o LEFT JOIN patient p ON p.patient_id = o.patient_id
         LEFT JOIN facility f ON f.facility_id = o.facility_id
  WHERE o.order_type = 'DMEPOS' AND o.od > DATE '2025-07-01'
)
SELECT link_key, max(facility_state) AS facility_state, max(facility_name) AS facility_name,
       max(provider_name) AS provider_name, max(mrn) AS patient_number, max(patient_name) AS patient_name,
       max(preferred_phone_number) AS preferred_number, max(preferred_phone) AS phone_type,
       max(ok_to_leave_detailed_message) AS message_ok, max(order_number) AS order_number,
       max(order_name) AS order_name, max(order_date) AS order_date
FROM j GROUP BY link_key
), r2 AS (SELECT d.patient_number, max(l.state) AS facility_state, max(l.facility) AS facility,
       max(pr.procedure_code) AS latest_procedure_code, max(c.service_date) AS latest_service_date
FROM claim_txn c
JOIN dim_patient d ON d.patient_key = c.patient_key
JOIN dim_location l ON l.location_key = c.location_key
JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
WHERE c.claim_id IS NOT NULL AND c.service_date >= DATE '2025-07-01'
  AND lower(d.is_deceased) LIKE '%not%' AND l.region_active = 1
  AND (pr.procedure_code LIKE 'E%' OR (pr.procedure_code LIKE 'L%' AND pr.procedure_code <> 'L8680'))
GROUP BY d.patient_number
)
SELECT r1.facility_state, r1.facility_name, r1.provider_name, r1.patient_name, r1.patient_number,
       r1.preferred_number, r1.phone_type, r1.message_ok, r1.order_number, r1.order_name, r1.order_date,
       CAST(NULL AS DATE) AS service_from, CAST(NULL AS DATE) AS service_to,
       CAST(NULL AS VARCHAR) AS coverage_type, r2.latest_procedure_code AS cpt_product,
       CAST(NULL AS VARCHAR) AS cpt_product_description
FROM r1 LEFT JOIN r2 ON r1.link_key = r2.facility_state || '_' || r2.patient_number
)
SELECT facility_state, facility_name, provider_name, patient_name, patient_number,
       max(CASE WHEN order_number IS NOT NULL THEN 1 ELSE 0 END) AS dme_ordered,
       max(CASE WHEN cpt_product IS NOT NULL THEN 1 ELSE 0 END) AS dme_filled
FROM d GROUP BY ALL
