-- Equipment orders of the last 18 months with link key and normalized MRN.
WITH orders AS (
  SELECT o.order_number, o.od AS order_day, o.provider_name, f.facility_state, f.name AS facility_name, p.mrn,
         upper(trim(replace(replace(p.mrn, '-', ''), ' ', ''))) AS mrn_normalized,
         p.first_name || ' ' || p.last_name AS patient_name, f.facility_state || '_' || p.mrn AS link_key,
         p.source_system_key
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS od
        FROM order_log) o
  LEFT JOIN patient p ON p.patient_id = o.patient_id
  LEFT JOIN facility f ON f.facility_id = o.facility_id
  WHERE o.order_type = 'DMEPOS' AND o.od > DATE '2025-01-01'
)
SELECT order_number, order_day, provider_name, facility_state, facility_name, mrn, mrn_normalized,
       patient_name, link_key, source_system_key FROM orders
