-- Living patients with equipment orders that have had no claim for 90 days.
WITH f AS ({first_claim_match}),
open_orders AS (
  SELECT DISTINCT p.patient_id, o.order_number, f.order_day
  FROM f JOIN order_log o ON o.order_number = f.order_number AND o.order_type = 'DMEPOS'
                         AND substr(o.order_date, 1, 10) = strftime(f.order_day, '%Y-%m-%d')
  JOIN patient p ON p.patient_id = o.patient_id
  LEFT JOIN facility c ON c.facility_id = o.facility_id
  WHERE f.matched = 0 AND f.order_day <= DATE '2026-07-01' - 90 AND f.link_key IS NOT DISTINCT FROM c.facility_state || '_' || p.mrn
), billed AS (
  SELECT d.patient_key, upper(trim(replace(replace(d.patient_number, '-', ''), ' ', ''))) AS mrn,
         is_deceased IS NOT NULL AND lower(is_deceased) NOT LIKE '%not%' AS gone FROM dim_patient d
)
SELECT p.patient_id, p.first_name || ' ' || p.last_name AS patient_name, p.preferred_phone_number AS phone,
       p.preferred_phone AS phone_type, p.ok_to_leave_detailed_message AS message_ok,
       (SELECT count(DISTINCT order_number) FROM open_orders o WHERE o.patient_id = p.patient_id) AS open_orders,
       (SELECT min(order_day) FROM open_orders o WHERE o.patient_id = p.patient_id) AS oldest_order,
       (SELECT min(a.appt_date) FROM appointment a JOIN billed b ON b.patient_key = a.patient_key
        WHERE b.mrn = upper(trim(replace(replace(p.mrn, '-', ''), ' ', ''))) AND a.appt_date > DATE '2026-07-01'
          AND a.cancel_reason_key <= 1) AS next_appt
FROM patient p
WHERE p.patient_id IN (SELECT patient_id FROM open_orders)
  AND NOT EXISTS (SELECT 1 FROM billed b WHERE b.gone AND b.mrn = upper(trim(replace(replace(p.mrn, '-', ''), ' ', ''))))
