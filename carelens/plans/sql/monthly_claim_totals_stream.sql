-- Lines, amounts and late lines per service month and line status over every transaction.
SELECT date_trunc('month', service_date)::DATE AS service_month, line_status, count(*)::BIGINT AS lines,
       CAST(sum(amount) AS DECIMAL(30,2)) AS amount,
       count(*) FILTER (WHERE date_diff('day', service_date, posted_at::DATE) > 60)::BIGINT AS late_lines
FROM claim_txn GROUP BY ALL
