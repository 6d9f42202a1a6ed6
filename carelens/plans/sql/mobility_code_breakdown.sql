-- K codes with at least five claims and their keyword category.
WITH c12 AS (
  SELECT c.*, pr.procedure_code, pr.procedure_description, d.patient_number, l.facility
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-07-01'
)
SELECT procedure_code, procedure_description, count(*)::BIGINT AS claim_count,
       count(DISTINCT patient_number)::BIGINT AS unique_patients,
       CASE WHEN upper(procedure_description) LIKE '%WHEELCHAIR%' THEN 'Wheelchair'
            WHEN upper(procedure_description) LIKE '%MOBILITY%' OR upper(procedure_description) LIKE '%SCOOTER%' THEN 'Mobility Device'
            WHEN upper(procedure_description) LIKE '%CUSHION%' OR upper(procedure_description) LIKE '%SEAT%' THEN 'Wheelchair Accessory'
            ELSE 'Other K-Code' END AS k_code_category
FROM c12 WHERE procedure_code LIKE 'K%' GROUP BY procedure_code, procedure_description HAVING count(*) >= 5
