-- Facilities ranked by a fill rate drawn towards the overall one, by volume.
WITH f AS ({match_rate_by_facility}),
t AS (SELECT sum(orders) AS n, sum(matched) / sum(orders) AS p, count(*) AS k, sum(orders * orders) AS n2 FROM f),
s AS (SELECT sum(orders * power(matched / orders - p, 2) / nullif(p * (1 - p), 0)) AS s FROM f, t),
r AS (SELECT t.*, coalesce(greatest(0, least(1, (s - k + 1) / nullif(n - n2 / n - k + 1, 0))), 0) AS rho FROM t, s),
a AS (
  SELECT facility_state, facility_name, orders, matched,
         round(100 * (p + orders * rho / (1 + (orders - 1) * rho) * (matched / orders - p)), 2) AS adjusted_rate_pct
  FROM f, r
)
SELECT row_number() OVER (ORDER BY adjusted_rate_pct, orders DESC, facility_state NULLS FIRST, facility_name NULLS FIRST)::INTEGER
         AS review_rank, *
FROM a
