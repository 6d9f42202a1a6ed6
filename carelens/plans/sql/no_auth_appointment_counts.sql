-- No-auth appointments per region, practice and month.
WITH noauth AS (
  SELECT l.region, l.company, l.practice, l.facility, a.provider_name AS scheduled_provider,
         CASE WHEN a.encounter_type NOT IN ('NP', 'FU', 'Proc') THEN 'Other' ELSE a.encounter_type END AS encounter_type_code,
         CASE WHEN a.encounter_type NOT IN ('NP', 'FU', 'Proc') THEN 'Other' ELSE a.encounter_type_name END AS encounter_type_name,
         d.patient_name AS patient, d.source_system || '-' || d.patient_number AS patient_number, a.appt_date
  FROM appointment a
  LEFT JOIN dim_location l ON l.location_key = a.location_key
  LEFT JOIN dim_patient d ON d.patient_key = a.patient_key
  WHERE a.cancel_reason_key <= 1 AND lower(d.is_deceased) LIKE '%not%'
    AND a.appt_date >= DATE '2022-07-01' AND a.status_category = 'Scheduled'
    AND a.appt_status IN ('No Auth', 'Auth Pending') AND l.region_active = 1
)
SELECT region, practice, date_trunc('month', appt_date)::DATE AS appt_month, count(*)::BIGINT AS appointments,
       count(DISTINCT patient_number)::BIGINT AS patients,
       count(*) FILTER (WHERE appt_date > DATE '2026-07-01')::BIGINT AS future
FROM noauth GROUP BY ALL
