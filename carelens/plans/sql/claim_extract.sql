-- Core-code claim transactions of the last 18 months with link attributes.
WITH claims AS (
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
)
SELECT txn_id, claim_id, service_date, patient_number, mrn_normalized, facility_state, facility_name,
       procedure_code, source_system, link_key FROM claims
