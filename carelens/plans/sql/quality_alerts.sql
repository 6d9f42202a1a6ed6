-- Alert rows for breached data-quality thresholds.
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
), claims AS (
  SELECT c.txn_id, c.claim_id, c.service_date, d.patient_number,
         upper(trim(replace(replace(d.patient_number, '-', ''), ' ', ''))) AS mrn_normalized,
         l.state AS facility_state, l.facility AS facility_name, pr.procedure_code, d.source_system,
         l.state || '_' || d.patient_number AS link_key, d.source_system_key, c.line_status
  FROM claim_txn c
  JOIN dim_procedure pr ON pr.procedure_key = c.procedure_key
  LEFT JOIN dim_location l ON l.location_key = c.location_key
  LEFT JOIN dim_patient d ON d.patient_key = c.patient_key
  WHERE c.claim_id IS NOT NULL AND c.service_date > DATE '2025-01-01'
    AND (pr.procedure_code LIKE 'E%' OR (pr.procedure_code LIKE 'L%' AND pr.procedure_code <> 'L8680'))
), ranked AS (
  SELECT o.*, c.txn_id AS claim_txn_id, c.claim_id, c.service_date AS claim_service_date,
         c.procedure_code AS claim_code,
         row_number() OVER (PARTITION BY o.rid ORDER BY c.service_date, c.txn_id) AS rn
  FROM (SELECT *, row_number() OVER () AS rid FROM orders) o
  LEFT JOIN claims c
    ON c.link_key = o.link_key AND c.service_date BETWEEN o.order_day AND o.order_day + INTERVAL 180 DAY
), firsts AS (
  SELECT order_number, order_day, link_key, facility_state, facility_name, provider_name, claim_txn_id, claim_id,
         claim_service_date, claim_code, date_diff('day', order_day, claim_service_date)::INTEGER AS days_to_claim,
         CASE WHEN claim_txn_id IS NULL THEN 0 ELSE 1 END AS matched
  FROM ranked WHERE rn = 1
),
r AS (SELECT CASE WHEN count(*) > 0 THEN ((20000 * (sum(matched)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS rate,
             quantile_cont(days_to_claim, 0.9) AS p90 FROM firsts),
fac AS (SELECT count(*) AS n, CASE WHEN count(*) > 0 THEN ((20000 * (sum(matched)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS pct FROM firsts GROUP BY facility_state, facility_name),
spread AS (SELECT max(pct) - min(pct) AS v FROM fac WHERE n >= 10),
cov AS (
  SELECT count(*) AS orders,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM facility_xwalk x WHERE x.active
                                        AND x.source_facility_id = CAST(ol.facility_id AS VARCHAR))) AS mapped
  FROM order_log ol
  WHERE ol.order_type = 'DMEPOS'
    AND CASE WHEN regexp_full_match(substr(ol.order_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_strptime(substr(ol.order_date, 1, 10), '%Y-%m-%d')::DATE END > DATE '2025-07-01'
),
bym AS (SELECT date_trunc('month', order_day)::DATE AS m, CASE WHEN count(*) > 0 THEN ((20000 * (sum(matched)) + (count(*))) // (2 * (count(*)))) / 100.0 END AS pct FROM firsts GROUP BY 1),
tr AS (SELECT a.m, a.pct - b.pct AS change FROM bym a JOIN bym b ON b.m = a.m - INTERVAL 1 MONTH)
SELECT 'match_rate_critical' AS alert, CAST(NULL AS DATE) AS period, rate AS value, 70.0 AS threshold FROM r WHERE rate < 70
UNION ALL SELECT 'match_rate_warning', NULL, rate, 80.0 FROM r WHERE rate >= 70 AND rate < 80
UNION ALL SELECT 'p90_latency', NULL, p90, 60.0 FROM r WHERE p90 > 60
UNION ALL SELECT 'facility_spread', NULL, v, 20.0 FROM spread WHERE v > 20
UNION ALL SELECT 'mapped_orders', NULL, mapped * 100.0 / orders, 95.0 FROM cov WHERE mapped * 100.0 / orders < 95
UNION ALL SELECT 'monthly_drop', m, change, -10.0 FROM tr WHERE change <= -10
