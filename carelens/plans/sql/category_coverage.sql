-- Staged orders and those with a scored claim match, per category.
WITH scored AS (
  SELECT s.order_id, s.patient_id, s.order_date, s.code, c.txn_id, pr.procedure_code AS line_code, c.service_date,
         px.billing_patient_id, px.match_confidence,
         CASE WHEN pr.procedure_code = s.code THEN 1 ELSE 0 END AS code_match,
         CASE WHEN c.service_date::TIMESTAMP >= s.order_date
               AND c.service_date::TIMESTAMP <= s.order_date + INTERVAL 180 DAY THEN 1 ELSE 0 END AS timing_match
  FROM staged_orders s
  JOIN patient_xwalk px ON px.source_patient_id = s.patient_id
  JOIN facility_xwalk fx ON fx.source_facility_id = s.facility_id
  JOIN code_ref r ON r.code = s.code AND r.include_in_analysis
  JOIN claim_txn c ON c.patient_key = px.billing_patient_id AND c.location_key = fx.billing_facility_id
  LEFT JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
), kept AS (
  SELECT *, CAST(0.4 * match_confidence + 0.3 * code_match + 0.3 * timing_match AS DECIMAL(6,3)) AS score
  FROM scored WHERE 0.4 * match_confidence + 0.3 * code_match + 0.3 * timing_match >= 0.70
),
cats AS (SELECT DISTINCT category, order_id FROM staged_orders),
j AS (SELECT cats.category, cats.order_id, k.txn_id FROM cats LEFT JOIN (SELECT DISTINCT order_id, txn_id FROM kept) k
      ON k.order_id = cats.order_id)
SELECT category, count(DISTINCT order_id)::BIGINT AS orders,
       count(DISTINCT CASE WHEN txn_id IS NOT NULL THEN order_id END)::BIGINT AS orders_with_claims,
       count(DISTINCT txn_id)::BIGINT AS claims_found,
       CASE WHEN count(DISTINCT order_id) > 0 THEN ((20000 * (count(DISTINCT CASE WHEN txn_id IS NOT NULL THEN order_id END)) + (count(DISTINCT order_id))) // (2 * (count(DISTINCT order_id)))) / 100.0 END AS coverage_pct
FROM j GROUP BY category
