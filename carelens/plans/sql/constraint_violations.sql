-- Rows breaking each CHECK and NOT NULL rule of the staged feed and the patient crosswalk.
WITH v AS (
  SELECT 'staged_orders' AS table_name, 'order_status' AS rule,
         count(*) FILTER (WHERE order_status NOT IN ('Placed', 'Sent_to_Vendor', 'In_Progress', 'Delivered', 'Cancelled', 'Denied')) AS violations
  FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'rental_or_purchase', count(*) FILTER (WHERE rental_or_purchase NOT IN ('Rental', 'Purchase')) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'quantity', count(*) FILTER (WHERE NOT (quantity > 0)) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:order_id', count(*) FILTER (WHERE order_id IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:patient_id', count(*) FILTER (WHERE patient_id IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:mrn', count(*) FILTER (WHERE mrn IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:facility_id', count(*) FILTER (WHERE facility_id IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:provider_id', count(*) FILTER (WHERE provider_id IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:order_type', count(*) FILTER (WHERE order_type IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:category', count(*) FILTER (WHERE category IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:code', count(*) FILTER (WHERE code IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:order_date', count(*) FILTER (WHERE order_date IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:order_status', count(*) FILTER (WHERE order_status IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:quantity', count(*) FILTER (WHERE quantity IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:rental_or_purchase', count(*) FILTER (WHERE rental_or_purchase IS NULL) FROM staged_orders
  UNION ALL SELECT 'staged_orders', 'not_null:load_date', count(*) FILTER (WHERE load_date IS NULL) FROM staged_orders
  UNION ALL SELECT 'patient_xwalk', 'match_confidence', count(*) FILTER (WHERE NOT (match_confidence BETWEEN 0.0 AND 1.0)) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'match_method', count(*) FILTER (WHERE match_method NOT IN ('Exact_MRN', 'DOB_Name', 'SSN', 'Fuzzy_Match', 'Manual')) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:source_patient_id', count(*) FILTER (WHERE source_patient_id IS NULL) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:source_mrn', count(*) FILTER (WHERE source_mrn IS NULL) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:billing_patient_id', count(*) FILTER (WHERE billing_patient_id IS NULL) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:billing_mrn', count(*) FILTER (WHERE billing_mrn IS NULL) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:match_method', count(*) FILTER (WHERE match_method IS NULL) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:match_confidence', count(*) FILTER (WHERE match_confidence IS NULL) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:source_system', count(*) FILTER (WHERE source_system IS NULL) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:active', count(*) FILTER (WHERE active IS NULL) FROM patient_xwalk
  UNION ALL SELECT 'patient_xwalk', 'not_null:last_updated', count(*) FILTER (WHERE last_updated IS NULL) FROM patient_xwalk
)
SELECT table_name, rule, violations::BIGINT AS violations FROM v WHERE violations > 0
