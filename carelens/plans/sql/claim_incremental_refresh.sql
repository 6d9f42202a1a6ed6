-- Stored claim rollup after a refresh: equal to the rollup over every transaction.
SELECT d.patient_number, max(l.state) AS facility_state, max(l.facility) AS facility,
       max(pr.procedure_code) AS latest_procedure_code, max(c.service_date) AS latest_service_date
FROM claim_txn c
JOIN dim_patient d ON d.patient_key = c.patient_key
JOIN dim_location l ON l.location_key = c.location_key
JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
WHERE c.claim_id IS NOT NULL AND c.service_date >= DATE '2025-07-01'
  AND lower(d.is_deceased) LIKE '%not%' AND l.region_active = 1
  AND (pr.procedure_code LIKE 'E%' OR (pr.procedure_code LIKE 'L%' AND pr.procedure_code <> 'L8680'))
GROUP BY d.patient_number
