-- Groups of transactions equal in every column but the transaction id.
SELECT min(txn_id) AS first_txn_id, claim_id, patient_key, service_date, procedure_key, amount,
       count(*)::BIGINT AS copies, CAST(amount * (count(*) - 1) AS DECIMAL(30,2)) AS extra_amount
FROM claim_txn
GROUP BY claim_id, patient_key, location_key, provider_key, procedure_key, service_date, posted_at, line_status,
         denial_reason, denial_category, amount
HAVING count(*) > 1
