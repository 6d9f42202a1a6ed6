-- Current valid version of every staged order: latest load, then status, then order date
-- (remaining ties broken by the other columns, greatest first).
WITH v AS (
  SELECT * FROM staged_orders
  WHERE coalesce(order_status IN ('Placed', 'Sent_to_Vendor', 'In_Progress', 'Delivered', 'Cancelled', 'Denied'), true)
    AND coalesce(rental_or_purchase IN ('Rental', 'Purchase'), true) AND coalesce(quantity > 0, true)
    AND order_id IS NOT NULL AND patient_id IS NOT NULL AND mrn IS NOT NULL AND facility_id IS NOT NULL
    AND provider_id IS NOT NULL AND order_type IS NOT NULL AND category IS NOT NULL AND code IS NOT NULL
    AND order_date IS NOT NULL AND order_status IS NOT NULL AND quantity IS NOT NULL
    AND rental_or_purchase IS NOT NULL AND load_date IS NOT NULL
), r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY load_date DESC, order_status DESC,
                                       order_date DESC, patient_id DESC NULLS LAST,
                                       mrn DESC NULLS LAST,
                                       facility_id DESC NULLS LAST,
                                       provider_id DESC NULLS LAST,
                                       order_type DESC NULLS LAST,
                                       category DESC NULLS LAST,
                                       code DESC NULLS LAST,
                                       quantity DESC NULLS LAST,
                                       rental_or_purchase DESC NULLS LAST,
                                       vendor_id DESC NULLS LAST,
                                       authorization_status DESC NULLS LAST,
                                       authorization_date DESC NULLS LAST,
                                       expected_delivery_date DESC NULLS LAST,
                                       actual_delivery_date DESC NULLS LAST) AS rn FROM v)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
