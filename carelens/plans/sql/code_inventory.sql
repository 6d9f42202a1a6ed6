-- Inventory of core, supply, temporary and enteral codes billed in the last 12 months.
WITH c12 AS (
  SELECT c.*, pr.procedure_code, pr.procedure_description, d.patient_number, l.facility
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-07-01'
)
SELECT procedure_code, procedure_description, count(*)::BIGINT AS claim_count,
       count(DISTINCT patient_number)::BIGINT AS unique_patients, count(DISTINCT facility)::BIGINT AS unique_facilities,
       min(service_date) AS earliest_service_date, max(service_date) AS latest_service_date,
       CASE WHEN procedure_code LIKE 'A%' THEN 'A-Codes (Medical/Surgical Supplies)'
            WHEN procedure_code LIKE 'E%' THEN 'E-Codes (DME Equipment)'
            WHEN procedure_code LIKE 'K%' THEN 'K-Codes (Temporary Codes)'
            WHEN procedure_code LIKE 'L%' THEN 'L-Codes (Prosthetics/Orthotics)'
            WHEN procedure_code LIKE 'B%' THEN 'B-Codes (Enteral/Parenteral)' END AS code_category,
       CASE WHEN procedure_code LIKE 'E%' OR (procedure_code LIKE 'L%' AND procedure_code <> 'L8680') THEN 1 ELSE 0 END
         AS currently_included
FROM c12
WHERE procedure_code LIKE 'E%' OR procedure_code LIKE 'A%' OR procedure_code LIKE 'K%' OR procedure_code LIKE 'B%'
   OR (procedure_code LIKE 'L%' AND procedure_code <> 'L8680')
GROUP BY procedure_code, procedure_description
