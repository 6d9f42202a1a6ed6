-- Top 25 excluded codes by 12-month volume with an inclusion priority.
WITH c12 AS (
  SELECT c.*, pr.procedure_code, pr.procedure_description, d.patient_number, l.facility
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-07-01'
),
g AS (SELECT procedure_code, procedure_description, count(*) AS claim_count FROM c12
      WHERE procedure_code LIKE 'A%' OR procedure_code LIKE 'K%' OR procedure_code LIKE 'B%' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (ORDER BY claim_count DESC, procedure_code ASC NULLS FIRST,
                                   procedure_description ASC NULLS FIRST) AS rk FROM g)
SELECT rk::INTEGER AS rank, procedure_code, procedure_description, claim_count::BIGINT AS claim_count,
       CASE WHEN claim_count < 10 THEN 'low'
            WHEN procedure_code IN ('A7030','A7031','A7032','A7033','A7034','A7035','A7036','A7037','A7038','A7039','A7044','A7045','A7046','A4604','A4605','A4606','A4607','A4608') OR (procedure_code LIKE 'K%' AND upper(procedure_description) LIKE '%WHEELCHAIR%') THEN 'high'
            WHEN procedure_code IN ('A4611','A4612','A4613','A4614','A4615','A4616','A4617','A4618','A4619','A4620') OR procedure_code LIKE 'B%' OR procedure_code LIKE 'A%' THEN 'medium'
            ELSE 'low' END AS priority
FROM r WHERE rk <= 25
