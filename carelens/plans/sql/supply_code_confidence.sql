-- A codes graded by equipment confidence, totals per grade.
WITH c12 AS (
  SELECT c.*, pr.procedure_code, pr.procedure_description, d.patient_number, l.facility
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-07-01'
),
g AS (
  SELECT procedure_code, procedure_description, count(*) AS claim_count, count(DISTINCT patient_number) AS up
  FROM c12 WHERE procedure_code LIKE 'A%' GROUP BY ALL
), graded AS (
  SELECT *, CASE WHEN procedure_code IN ('A7030','A7031','A7032','A7033','A7034','A7035','A7036','A7037','A7038','A7039','A7044','A7045','A7046','A4604','A4605','A4606','A4608','A4611','A4612','A4613','A4614','A4615','A4616','A4617','A4618','A4619','A4620') THEN 'High Confidence DME'
                 WHEN upper(procedure_description) LIKE '%CPAP%' OR upper(procedure_description) LIKE '%MASK%'
                   OR upper(procedure_description) LIKE '%TUBING%' OR upper(procedure_description) LIKE '%FILTER%'
                   OR upper(procedure_description) LIKE '%BATTERY%' THEN 'Likely DME Supply'
                 ELSE 'Review Required' END AS dme_confidence
  FROM g
)
SELECT dme_confidence, count(*)::BIGINT AS code_count, sum(claim_count)::BIGINT AS total_claims,
       sum(up)::BIGINT AS total_patients
FROM graded GROUP BY dme_confidence
