-- Days from service to posting per service month.
WITH c AS (SELECT date_trunc('month', service_date)::DATE AS service_month,
                  date_diff('day', service_date, posted_at::DATE) AS lag_days
           FROM claim_txn WHERE service_date IS NOT NULL AND posted_at IS NOT NULL)
SELECT service_month, count(*)::BIGINT AS txns, count(*) FILTER (WHERE lag_days <= 30)::BIGINT AS within_30,
       count(*) FILTER (WHERE lag_days > 60)::BIGINT AS over_60, count(*) FILTER (WHERE lag_days > 180)::BIGINT AS over_180,
       max(lag_days)::INTEGER AS max_lag_days, quantile_cont(lag_days, 0.95) AS p95_lag_days
FROM c GROUP BY service_month
