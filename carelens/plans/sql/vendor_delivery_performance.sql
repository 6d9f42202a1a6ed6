-- Delivery speed and lateness per vendor and category from the latest version of each staged order.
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
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, order_status DESC NULLS LAST,
                                 order_date DESC NULLS LAST, patient_id DESC NULLS LAST, mrn DESC NULLS LAST, facility_id DESC NULLS LAST, provider_id DESC NULLS LAST, order_type DESC NULLS LAST, category DESC NULLS LAST, code DESC NULLS LAST, quantity DESC NULLS LAST, rental_or_purchase DESC NULLS LAST, vendor_id DESC NULLS LAST, authorization_status DESC NULLS LAST, authorization_date DESC NULLS LAST, expected_delivery_date DESC NULLS LAST, actual_delivery_date DESC NULLS LAST) AS rn
    FROM staged_orders) WHERE rn = 1
), j AS (
  SELECT c.*, floor(date_diff('second', c.order_date, c.actual_delivery_date) / 86400.0) AS d,
         c.order_id IN (SELECT order_id FROM kept) AS m
  FROM cur c
), g AS (
  SELECT vendor_id, category, count(*) AS orders, count(actual_delivery_date) AS delivered,
         quantile_cont(d, 0.5) AS median_days_to_delivery, quantile_cont(d, 0.9) AS p90_days_to_delivery,
         count(*) FILTER (WHERE actual_delivery_date > expected_delivery_date) AS late_deliveries,
         count(*) FILTER (WHERE m) AS with_claim_match
  FROM j GROUP BY vendor_id, category
)
SELECT vendor_id, category, orders::BIGINT AS orders, delivered::BIGINT AS delivered, median_days_to_delivery,
       p90_days_to_delivery, late_deliveries::BIGINT AS late_deliveries, CASE WHEN delivered > 0 THEN ((20000 * (late_deliveries) + (delivered)) // (2 * (delivered))) / 100.0 END AS late_pct,
       with_claim_match::BIGINT AS with_claim_match, CASE WHEN orders > 0 THEN ((20000 * (with_claim_match) + (orders)) // (2 * (orders))) / 100.0 END AS claim_match_pct
FROM g
