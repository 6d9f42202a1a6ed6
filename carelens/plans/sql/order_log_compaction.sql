-- Valid order rows: the current version of each order loaded before June 2026, and all later rows once.
WITH valid AS (
  SELECT DISTINCT * FROM staged_orders
  WHERE order_status IN ('Placed', 'Sent_to_Vendor', 'In_Progress', 'Delivered', 'Cancelled', 'Denied')
    AND rental_or_purchase IN ('Rental', 'Purchase') AND quantity > 0 AND order_id IS NOT NULL AND patient_id IS NOT NULL
    AND mrn IS NOT NULL AND facility_id IS NOT NULL AND provider_id IS NOT NULL AND order_type IS NOT NULL
    AND category IS NOT NULL AND code IS NOT NULL AND order_date IS NOT NULL AND load_date IS NOT NULL
), early AS (
  SELECT * FROM valid WHERE load_date < TIMESTAMP '2026-06-01 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, order_status DESC, order_date DESC,
    patient_id DESC, mrn DESC, facility_id DESC, provider_id DESC, order_type DESC, category DESC, code DESC,
    quantity DESC, rental_or_purchase DESC, vendor_id DESC NULLS LAST, authorization_status DESC NULLS LAST,
    authorization_date DESC NULLS LAST, expected_delivery_date DESC NULLS LAST, actual_delivery_date DESC NULLS LAST) = 1
)
SELECT 'snapshot' AS part, * FROM early
UNION ALL SELECT 'change', * FROM valid WHERE load_date >= TIMESTAMP '2026-06-01 00:00:00'
