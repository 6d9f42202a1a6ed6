-- Per clinical facility with equipment orders in 12 months: address, orders, patients, first and last day.
WITH e AS (
  SELECT f.facility_id, f.name, f.facility_state, f.address1, f.city, f.zip_code,
         count(DISTINCT o.order_number) AS dme_order_count, count(DISTINCT o.patient_id) AS unique_patients,
         min(o.od) AS first_order, max(o.od) AS last_order
  FROM (SELECT *, CASE WHEN regexp_full_match(substr(order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                       THEN try_strptime(substr(order_date, 1, 10), '%Y-%m-%d')::DATE END AS od
        FROM order_log) o
  JOIN facility f ON f.facility_id = o.facility_id
  WHERE o.order_type = 'DMEPOS' AND o.od > DATE '2025-07-01'
  GROUP BY f.facility_id, f.name, f.facility_state, f.address1, f.city, f.zip_code
)
SELECT facility_id, name, facility_state, address1, city, zip_code, dme_order_count::BIGINT AS dme_order_count,
       unique_patients::BIGINT AS unique_patients, first_order, last_order FROM e
