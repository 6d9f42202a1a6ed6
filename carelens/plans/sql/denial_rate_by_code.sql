-- Lines, denied lines and denial rate per procedure code and service month.
SELECT pr.procedure_code, date_trunc('month', c.service_date)::DATE AS service_month, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE c.line_status = 'Denied')::BIGINT AS denied_lines,
       CASE WHEN count(*) > 0 THEN ((20000 * (count(*) FILTER (WHERE c.line_status = 'Denied')) + (count(*))) // (2 * (count(*)))) / 100.0 END AS denial_rate_pct
FROM claim_txn c LEFT JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
GROUP BY 1, 2
