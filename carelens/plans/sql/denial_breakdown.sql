-- Denied lines, claims and amounts by denial reason and category.
WITH g AS (SELECT denial_reason, denial_category, count(*) AS n, count(DISTINCT claim_id) AS c,
                  CAST(sum(amount) AS DECIMAL(30,2)) AS amt
           FROM claim_txn WHERE line_status = 'Denied' GROUP BY ALL)
SELECT denial_reason, denial_category, n::BIGINT AS denied_lines, c::BIGINT AS denied_claims, amt AS denied_amount,
       CASE WHEN sum(n) OVER () > 0 THEN ((20000 * (n) + (sum(n) OVER ())) // (2 * (sum(n) OVER ()))) / 100.0 END AS share_pct
FROM g
