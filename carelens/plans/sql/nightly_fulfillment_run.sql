-- How far every received order came: validity, mappings, code in effect, and claim lines of both crosswalks.
WITH o AS ({incremental_order_load}), px AS ({patient_crosswalk_refresh}),
fx AS (SELECT * FROM facility_xwalk WHERE active), ref AS (SELECT * FROM code_ref WHERE include_in_analysis),
s AS (
  SELECT o.*, CASE
    WHEN patient_id NOT IN (SELECT source_patient_id FROM px) THEN 'patient'
    WHEN facility_id NOT IN (SELECT source_facility_id FROM fx) THEN 'facility'
    WHEN NOT EXISTS (SELECT 1 FROM ref r WHERE r.code = o.code AND o.order_date::DATE >= r.effective_date
                     AND o.order_date::DATE <= coalesce(r.expiration_date, DATE '9999-12-31')) THEN 'code' END AS stopped
  FROM o
), lines AS (
  SELECT DISTINCT s.order_id, c.txn_id, c.line_status
  FROM s JOIN px ON px.source_patient_id = s.patient_id JOIN fx ON fx.source_facility_id = s.facility_id
  JOIN claim_txn c ON c.patient_key = px.billing_patient_id AND c.location_key = fx.billing_facility_id
  JOIN dim_procedure p ON p.procedure_key = c.procedure_key
  WHERE s.stopped IS NULL AND p.procedure_code IN (SELECT code FROM ref)
    AND c.service_date::TIMESTAMP BETWEEN s.order_date AND s.order_date + INTERVAL 180 DAY
    AND 0.4 * px.match_confidence + 0.3 * (p.procedure_code = s.code)::INTEGER + 0.3 >= 0.7
), n AS (
  SELECT order_id, count(*) AS lines, bool_or(line_status = 'Paid') AS paid, bool_or(line_status = 'Denied') AS denied,
         bool_or(line_status IS NULL OR line_status IN ('Pending', 'Under Review', 'Appealed')) AS pending
  FROM lines GROUP BY order_id
)
SELECT a.order_id, CASE WHEN s.order_id IS NULL THEN 'invalid' WHEN stopped IS NOT NULL THEN stopped
                        WHEN lines IS NULL THEN 'no_claim' ELSE 'linked' END AS outcome,
       coalesce(lines, 0) AS lines,
       CASE WHEN s.order_id IS NULL THEN NULL WHEN paid THEN 'filled' WHEN pending THEN 'pending' WHEN denied THEN 'denied'
            WHEN lines IS NULL AND DATE '2026-07-01' <= order_date::DATE + 180 THEN 'pending' ELSE 'not_filled' END AS status
FROM (SELECT DISTINCT order_id FROM staged_orders) a LEFT JOIN s USING (order_id) LEFT JOIN n USING (order_id)
