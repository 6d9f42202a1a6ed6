-- Product-limit estimate of the share of orders filled by each day, per state.
WITH o AS (
  SELECT facility_state, coalesce(claim_service_date <= DATE '2026-07-01', false) AS filled,
         CASE WHEN coalesce(claim_service_date <= DATE '2026-07-01', false) THEN days_to_claim
              ELSE least(180, date_diff('day', order_day, DATE '2026-07-01')) END AS t
  FROM ({first_claim_match}) WHERE order_day <= DATE '2026-07-01'
), days AS (SELECT DISTINCT facility_state, t AS day FROM o WHERE filled),
risk AS (
  SELECT d.facility_state, d.day, count(*) AS at_risk, count(*) FILTER (WHERE o.filled AND o.t = d.day) AS filled
  FROM days d JOIN o ON o.facility_state IS NOT DISTINCT FROM d.facility_state AND o.t >= d.day GROUP BY ALL
)
SELECT r.facility_state, r.day::INTEGER AS day, r.at_risk, r.filled, 1 - product(1 - e.filled / e.at_risk) AS filled_share
FROM risk r JOIN risk e ON e.facility_state IS NOT DISTINCT FROM r.facility_state AND e.day <= r.day GROUP BY ALL
