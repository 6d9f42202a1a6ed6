-- Effect of requiring a billing-location name match on the 12-month match rate.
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
  WHERE o.order_type = 'DMEPOS' AND o.od > DATE '2025-07-01'
),
f AS (
  SELECT o.*,
    EXISTS (SELECT 1 FROM dim_location l WHERE upper(trim(l.facility)) = upper(trim(o.facility_name))) AS has_mapping,
    EXISTS (SELECT 1 FROM claim_txn c JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
            JOIN dim_location l ON l.location_key = c.location_key JOIN dim_patient p ON p.patient_key = c.patient_key
            WHERE (pr.procedure_code LIKE 'E%' OR (pr.procedure_code LIKE 'L%' AND pr.procedure_code <> 'L8680'))
              AND l.state || '_' || p.patient_number = o.link_key AND c.service_date >= o.order_day) AS has_claim
  FROM orders o
), t AS (
  SELECT count(*) AS total_orders, count(*) FILTER (WHERE has_mapping) AS orders_with_mapping,
         count(*) FILTER (WHERE has_claim) AS orders_with_claims,
         count(*) FILTER (WHERE has_mapping AND has_claim) AS mapped_with_claims
  FROM f
)
SELECT total_orders::BIGINT AS total_orders, orders_with_mapping::BIGINT AS orders_with_mapping,
       orders_with_claims::BIGINT AS orders_with_claims, mapped_with_claims::BIGINT AS mapped_with_claims,
       CASE WHEN total_orders > 0 THEN ((20000 * (orders_with_claims) + (total_orders)) // (2 * (total_orders))) / 100.0 END AS current_rate_pct,
       CASE WHEN orders_with_mapping > 0 THEN ((20000 * (mapped_with_claims) + (orders_with_mapping)) // (2 * (orders_with_mapping))) / 100.0 END AS enforced_rate_pct,
       CASE WHEN total_orders > 0 THEN ((20000 * (total_orders - orders_with_mapping) + (total_orders)) // (2 * (total_orders))) / 100.0 END AS dropped_pct
FROM t
