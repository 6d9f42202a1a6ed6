-- Claim lines whose code is included and in effect on the service date.
SELECT c.txn_id, c.claim_id, c.patient_key, c.service_date, pr.procedure_code, max(r.category) AS category
FROM claim_txn c
JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
JOIN code_ref r ON r.code = pr.procedure_code AND r.include_in_analysis
  AND r.effective_date <= c.service_date AND (r.expiration_date IS NULL OR r.expiration_date >= c.service_date)
GROUP BY c.txn_id, c.claim_id, c.patient_key, c.service_date, pr.procedure_code
