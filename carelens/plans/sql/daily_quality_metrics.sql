-- Patient, facility and code coverage rates for orders loaded since 2026-06-01.
WITH o AS (SELECT * FROM staged_orders WHERE load_date >= TIMESTAMP '2026-06-01 00:00:00'),
p AS (SELECT count(*) AS d, count(x.source_patient_id) AS n FROM o LEFT JOIN patient_xwalk x ON x.source_patient_id = o.patient_id),
f AS (SELECT count(*) AS d, count(x.source_facility_id) AS n FROM o LEFT JOIN facility_xwalk x ON x.source_facility_id = o.facility_id),
c AS (SELECT count(*) AS d, count(r.code) AS n FROM o LEFT JOIN code_ref r ON r.code = o.code AND r.include_in_analysis)
SELECT DATE '2026-06-01' AS metric_date, 'Patient_Match_Rate' AS metric_name, CASE WHEN d > 0 THEN round(CAST(n AS DECIMAL(38,6)) * 100 / d, 2)::DECIMAL(5,2) END AS metric_value FROM p
UNION ALL SELECT DATE '2026-06-01', 'Facility_Match_Rate', CASE WHEN d > 0 THEN round(CAST(n AS DECIMAL(38,6)) * 100 / d, 2)::DECIMAL(5,2) END FROM f
UNION ALL SELECT DATE '2026-06-01', 'HCPCS_Coverage_Rate', CASE WHEN d > 0 THEN round(CAST(n AS DECIMAL(38,6)) * 100 / d, 2)::DECIMAL(5,2) END FROM c
