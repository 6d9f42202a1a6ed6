-- Claims of the last 12 months outside the core code set, per equipment category.
WITH c12 AS (
  SELECT pr.procedure_code, d.patient_number,
       CASE WHEN upper(procedure_description) LIKE '%WHEELCHAIR%' THEN 'Wheelchair'
            WHEN upper(procedure_description) LIKE '%CPAP%' OR upper(procedure_description) LIKE '%SLEEP%' THEN 'Sleep Equipment'
            WHEN upper(procedure_description) LIKE '%OXYGEN%' OR upper(procedure_description) LIKE '%CONCENTRATOR%' THEN 'Oxygen Equipment'
            WHEN upper(procedure_description) LIKE '%WALKER%' OR upper(procedure_description) LIKE '%CANE%' THEN 'Mobility Aids'
            WHEN upper(procedure_description) LIKE '%MASK%' OR upper(procedure_description) LIKE '%TUBING%' THEN 'DME Supplies'
            WHEN upper(procedure_description) LIKE '%BATTERY%' OR upper(procedure_description) LIKE '%CHARGER%' THEN 'DME Accessories'
            ELSE 'Other/Unknown' END AS dme_category
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-07-01'
    AND left(pr.procedure_code, 1) IN ('A', 'K', 'B')
)
SELECT dme_category, count(DISTINCT procedure_code) AS codes, count(*) AS claim_count,
       count(DISTINCT patient_number) AS unique_patients,
       ((20000 * count(*) + (SELECT count(*) FROM c12)) // (2 * (SELECT count(*) FROM c12))) / 100.0 AS pct_of_excluded_volume
FROM c12 GROUP BY dme_category
