-- Source patients with more than one active crosswalk row, as a PASS or FAIL test result.
WITH d AS (SELECT source_patient_id FROM patient_xwalk WHERE active GROUP BY 1 HAVING count(*) > 1),
n AS (SELECT count(*)::INTEGER AS error_count FROM d)
SELECT 'PatientCrosswalkAccuracy' AS test_name, CASE WHEN error_count > 0 THEN 'FAIL' ELSE 'PASS' END AS result,
       error_count, TIMESTAMP '2026-07-01 12:00:00' AS test_date
FROM n
