-- Excluded A, K and B codes with at least ten claims, share of excluded volume and keyword category.
WITH c12 AS (
  SELECT c.*, pr.procedure_code, pr.procedure_description, d.patient_number, l.facility
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-07-01'
),
g AS (
  SELECT procedure_code, procedure_description, count(*) AS claim_count,
         count(DISTINCT patient_number) AS unique_patients
  FROM c12 WHERE procedure_code LIKE 'A%' OR procedure_code LIKE 'K%' OR procedure_code LIKE 'B%'
  GROUP BY ALL HAVING count(*) >= 10
), t AS (SELECT *, sum(claim_count) OVER () AS total FROM g)
SELECT procedure_code, procedure_description, claim_count::BIGINT AS claim_count, unique_patients::BIGINT AS unique_patients,
       CASE WHEN total > 0 THEN ((20000 * (claim_count) + (total)) // (2 * (total))) / 100.0 END AS pct_of_excluded_volume,
       CASE WHEN upper(procedure_description) LIKE '%WHEELCHAIR%' THEN 'Wheelchair'
            WHEN upper(procedure_description) LIKE '%CPAP%' OR upper(procedure_description) LIKE '%SLEEP%' THEN 'Sleep Equipment'
            WHEN upper(procedure_description) LIKE '%OXYGEN%' OR upper(procedure_description) LIKE '%CONCENTRATOR%' THEN 'Oxygen Equipment'
            WHEN upper(procedure_description) LIKE '%WALKER%' OR upper(procedure_description) LIKE '%CANE%' THEN 'Mobility Aids'
            WHEN upper(procedure_description) LIKE '%MASK%' OR upper(procedure_description) LIKE '%TUBING%' THEN 'DME Supplies'
            WHEN upper(procedure_description) LIKE '%BATTERY%' OR upper(procedure_description) LIKE '%CHARGER%' THEN 'DME Accessories'
            ELSE 'Other/Unknown' END AS dme_category
FROM t
