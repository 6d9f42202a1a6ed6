-- Crosswalk after applying every version: latest per mapping wins, inactive latest deletes
-- (remaining ties ordered by source MRN, billing MRN and source system, greatest first).
WITH r AS (SELECT *, row_number() OVER (PARTITION BY source_patient_id, billing_patient_id
                                        ORDER BY last_updated DESC, active DESC, match_confidence DESC,
                                                 match_method DESC, source_mrn DESC NULLS LAST,
                                                 billing_mrn DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
           FROM patient_xwalk)
SELECT source_patient_id, billing_patient_id, source_mrn, billing_mrn, match_method, match_confidence, source_system,
       last_updated
FROM r WHERE rn = 1 AND active
