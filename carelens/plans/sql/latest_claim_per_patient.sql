-- Code, state and facility of each patient's latest eligible core-code claim.
WITH c AS (
  SELECT d.patient_number, c.service_date, pr.procedure_code, c.txn_id, l.state, l.facility
  FROM claim_txn c
  JOIN dim_patient d ON d.patient_key = c.patient_key
  JOIN dim_location l ON l.location_key = c.location_key
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  WHERE c.claim_id IS NOT NULL AND c.service_date >= DATE '2025-07-01'
    AND lower(d.is_deceased) LIKE '%not%' AND l.region_active = 1
    AND (pr.procedure_code LIKE 'E%' OR (pr.procedure_code LIKE 'L%' AND pr.procedure_code <> 'L8680'))
), r AS (SELECT *, row_number() OVER (PARTITION BY patient_number ORDER BY service_date DESC, procedure_code DESC,
                                       txn_id DESC) AS rn FROM c)
SELECT patient_number, service_date AS latest_service_date, procedure_code AS latest_code, state AS facility_state,
       facility FROM r WHERE rn = 1
