-- Per billing location with core-code claims in 12 months: address, claims, patients, first and last day.
WITH d AS (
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
)
SELECT location_key, facility, state, city, zip, region, dme_claim_count::BIGINT AS dme_claim_count,
       unique_patients::BIGINT AS unique_patients, first_service, last_service FROM d
