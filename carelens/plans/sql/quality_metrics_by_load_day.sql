-- Matched and all joined rows of each quality metric per load day, and the rate over that and all later days.
WITH joined AS (
  SELECT load_date, 'Patient_Match_Rate' AS metric_name, x.source_patient_id IS NOT NULL AS hit
  FROM staged_orders o LEFT JOIN patient_xwalk x ON x.source_patient_id = o.patient_id
  UNION ALL SELECT load_date, 'Facility_Match_Rate', x.source_facility_id IS NOT NULL
  FROM staged_orders o LEFT JOIN facility_xwalk x ON x.source_facility_id = o.facility_id
  UNION ALL SELECT load_date, 'HCPCS_Coverage_Rate', r.code IS NOT NULL
  FROM staged_orders o LEFT JOIN code_ref r ON r.code = o.code AND r.include_in_analysis
), daily AS (
  SELECT load_date::DATE AS load_day, metric_name, count(*) FILTER (WHERE hit) AS matched, count(*) AS total
  FROM joined GROUP BY ALL
)
SELECT d.load_day, d.metric_name, d.matched, d.total,
       round(sum(l.matched)::DECIMAL(38,6) * 100 / sum(l.total), 2)::DECIMAL(5,2) AS since_pct
FROM daily d JOIN daily l ON l.metric_name = d.metric_name AND l.load_day >= d.load_day GROUP BY ALL
