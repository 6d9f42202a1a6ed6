-- The current version of every staged order with its best claim line, status and gap.
WITH cur AS (
  SELECT * FROM staged_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY load_date DESC NULLS LAST, order_status DESC NULLS LAST, order_date DESC NULLS LAST,
             patient_id DESC NULLS LAST, mrn DESC NULLS LAST, facility_id DESC NULLS LAST, provider_id DESC NULLS LAST,
             order_type DESC NULLS LAST, category DESC NULLS LAST, code DESC NULLS LAST, quantity DESC NULLS LAST,
             rental_or_purchase DESC NULLS LAST, vendor_id DESC NULLS LAST, authorization_status DESC NULLS LAST,
             authorization_date DESC NULLS LAST, expected_delivery_date DESC NULLS LAST,
             actual_delivery_date DESC NULLS LAST) = 1
), analysed AS (SELECT DISTINCT code FROM code_ref WHERE include_in_analysis),
pairs AS (
  SELECT s.order_id, c.txn_id, c.service_date, c.line_status,
         0.4 * px.match_confidence + 0.3 * (CASE WHEN pr.procedure_code = s.code THEN 1 ELSE 0 END) + 0.3 AS score
  FROM cur s
  JOIN patient_xwalk px ON px.source_patient_id = s.patient_id
  JOIN facility_xwalk fx ON fx.source_facility_id = s.facility_id
  JOIN claim_txn c ON c.patient_key = px.billing_patient_id AND c.location_key = fx.billing_facility_id
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  WHERE s.code IN (SELECT code FROM analysed) AND pr.procedure_code IN (SELECT code FROM analysed)
    AND c.service_date::TIMESTAMP BETWEEN s.order_date AND s.order_date + INTERVAL 180 DAY
), lines AS (
  SELECT order_id, txn_id, service_date, line_status, max(score) AS score
  FROM pairs WHERE score >= 0.70 GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY score DESC, service_date, txn_id) AS place,
         count(*) OVER o AS n, bool_or(line_status = 'Paid') OVER o AS paid,
         bool_or(line_status IS NULL OR line_status IN ('Pending', 'Under Review', 'Appealed')) OVER o AS pending,
         bool_or(line_status = 'Denied') OVER o AS denied
  FROM lines WINDOW o AS (PARTITION BY order_id)
)
SELECT s.order_id, s.patient_id, s.facility_id, s.category, s.code, s.order_date, s.order_status,
       coalesce(l.n, 0) AS lines, l.txn_id, l.service_date, l.score,
       CASE WHEN l.paid THEN 'filled' WHEN l.pending THEN 'pending' WHEN l.denied THEN 'denied'
            WHEN l.n IS NULL AND DATE '2026-07-01' <= s.order_date::DATE + 180 THEN 'pending' ELSE 'not_filled' END AS status,
       CASE WHEN l.n IS NOT NULL THEN NULL
            WHEN NOT EXISTS (SELECT 1 FROM patient_xwalk x WHERE x.source_patient_id = s.patient_id) THEN 'patient'
            WHEN NOT EXISTS (SELECT 1 FROM facility_xwalk x WHERE x.source_facility_id = s.facility_id) THEN 'facility'
            WHEN NOT EXISTS (SELECT 1 FROM analysed a WHERE a.code = s.code) THEN 'code' ELSE 'no_claim' END AS gap
FROM cur s LEFT JOIN ranked l ON l.order_id IS NOT DISTINCT FROM s.order_id AND l.place = 1
