-- Distinct patients under the current and the expanded code set.
WITH c12 AS (
  SELECT c.*, pr.procedure_code, pr.procedure_description, d.patient_number, l.facility
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-07-01'
),
cur AS (SELECT DISTINCT patient_number FROM c12 WHERE patient_number IS NOT NULL
        AND (procedure_code LIKE 'E%' OR (procedure_code LIKE 'L%' AND procedure_code <> 'L8680'))),
ex AS (SELECT DISTINCT patient_number FROM c12 WHERE patient_number IS NOT NULL
       AND (procedure_code LIKE 'E%' OR (procedure_code LIKE 'L%' AND procedure_code <> 'L8680')
            OR procedure_code IN ('A7030','A7031','A7032','A7033','A7034','A7035','A7036','A7037','A7038','A7039','A7044','A7045','A7046','A4604','A4605','A4606','A4608')
            OR (procedure_code LIKE 'K%' AND upper(procedure_description) LIKE '%WHEELCHAIR%'))),
n AS (SELECT (SELECT count(*) FROM cur) AS a, (SELECT count(*) FROM ex) AS b)
SELECT a::BIGINT AS patients_with_current_codes, b::BIGINT AS patients_with_expanded_codes,
       (b - a)::BIGINT AS additional_patients, CASE WHEN a > 0 THEN ((20000 * (b - a) + (a)) // (2 * (a))) / 100.0 END AS pct_increase
FROM n
