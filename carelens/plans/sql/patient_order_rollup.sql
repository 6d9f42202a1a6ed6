-- One row per order link key over last year's equipment orders, each column an independent maximum.
WITH o AS (
  SELECT ol.*,
         CASE WHEN regexp_full_match(substr(ol.order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(ol.order_date, 1, 10), '%Y-%m-%d')::DATE END AS od
  FROM order_log ol
), j AS (
  SELECT f.facility_state || '_' || p.mrn AS link_key, f.facility_state, f.name AS facility_name,
         o.provider_name, p.mrn, p.first_name || ' ' || p.last_name AS patient_name,
         p.preferred_phone_number, p.preferred_phone, p.ok_to_leave_detailed_message,
         o.order_number, o.order_name, o.order_date
  FROM o LEFT JOIN patient p ON p.patient_id = o.patient_id
         LEFT JOIN facility f ON f.facility_id = o.facility_id
  WHERE o.order_type = 'DMEPOS' AND o.od > DATE '2025-07-01'
)
SELECT link_key, max(facility_state) AS facility_state, max(facility_name) AS facility_name,
       max(provider_name) AS provider_name, max(mrn) AS patient_number, max(patient_name) AS patient_name,
       max(preferred_phone_number) AS preferred_number, max(preferred_phone) AS phone_type,
       max(ok_to_leave_detailed_message) AS message_ok, max(order_number) AS order_number,
       max(order_name) AS order_name, max(order_date) AS order_date
FROM j GROUP BY link_key
