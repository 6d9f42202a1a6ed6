-- Mappings still valid, and those found for patients without one.
WITH resolved AS (
  WITH p AS (SELECT patient_id, mrn, dob, ssn, upper(trim(last_name)) AS lst,
                    upper(trim(first_name || ' ' || last_name)) AS full_name FROM patient),
  b AS (SELECT patient_key, patient_number, dob, ssn, upper(trim(last_name)) AS lst,
               upper(trim(first_name || ' ' || last_name)) AS full_name FROM dim_patient),
  c AS (
    SELECT p.patient_id, 1 AS tier, b.patient_key FROM p JOIN b ON b.patient_number = p.mrn
    UNION ALL SELECT p.patient_id, 2, b.patient_key FROM p JOIN b ON b.dob = p.dob AND b.lst = p.lst
    UNION ALL SELECT p.patient_id, 3, b.patient_key FROM p JOIN b ON b.ssn = p.ssn
    UNION ALL SELECT p.patient_id, 4, b.patient_key FROM p JOIN b ON b.dob = p.dob
      WHERE levenshtein(p.full_name, b.full_name) <= 2
  ), best AS (SELECT patient_id, min(tier) AS tier FROM c GROUP BY patient_id),
  w AS (SELECT c.patient_id, c.tier, min(c.patient_key) AS k, count(DISTINCT c.patient_key) AS n
        FROM c JOIN best USING (patient_id, tier) GROUP BY c.patient_id, c.tier)
  SELECT p.patient_id, w.k AS billing_patient_key,
         CASE w.tier WHEN 1 THEN 'Exact_MRN' WHEN 2 THEN 'DOB_Name' WHEN 3 THEN 'SSN' WHEN 4 THEN 'Fuzzy_Match'
              ELSE 'Exception' END AS match_method,
         CAST(CASE w.tier WHEN 1 THEN 1.00 WHEN 2 THEN 0.80 WHEN 3 THEN 0.80 WHEN 4 THEN 0.50 END AS DECIMAL(3,2))
           AS match_confidence,
         CASE WHEN w.n > 1 THEN 1 ELSE 0 END AS multiple,
         CASE WHEN w.tier IS NULL OR w.tier = 4 OR w.n > 1 THEN 1 ELSE 0 END AS flagged
  FROM p LEFT JOIN w ON w.patient_id = p.patient_id
), current_rows AS (
  WITH r AS (SELECT *, row_number() OVER (PARTITION BY source_patient_id, billing_patient_id
                                          ORDER BY last_updated DESC, active DESC, match_confidence DESC,
                                                   match_method DESC, source_mrn DESC NULLS LAST,
                                                   billing_mrn DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
             FROM patient_xwalk)
  SELECT source_patient_id, billing_patient_id, source_mrn, billing_mrn, match_method, match_confidence, source_system,
         last_updated
  FROM r WHERE rn = 1 AND active
), kept AS (SELECT * FROM current_rows WHERE billing_patient_id IN (SELECT patient_key FROM dim_patient)),
deleted AS (
  SELECT source_patient_id, billing_patient_id FROM patient_xwalk
  EXCEPT SELECT source_patient_id, billing_patient_id FROM current_rows
)
SELECT *, 'kept' AS origin, 0 AS needs_review FROM kept
UNION ALL
SELECT DISTINCT p.patient_id::VARCHAR, r.billing_patient_key, p.mrn, b.patient_number, r.match_method, r.match_confidence,
       NULL, TIMESTAMP '2026-07-01 12:00:00', 'added', r.flagged
FROM patient p
JOIN resolved r ON r.patient_id = p.patient_id AND r.match_method <> 'Exception'
JOIN dim_patient b ON b.patient_key = r.billing_patient_key
WHERE NOT EXISTS (SELECT 1 FROM kept k WHERE k.source_patient_id = p.patient_id::VARCHAR)
  AND NOT EXISTS (SELECT 1 FROM deleted d WHERE d.source_patient_id = p.patient_id::VARCHAR
                                            AND d.billing_patient_id = r.billing_patient_key)
