-- Patient activity report with recent, inactive and never-seen counters.
WITH elig AS (
  SELECT a.appointment_id, a.appt_date, a.status_category, d.person_id, l.region, l.company, l.practice, l.facility,
         a.provider_name AS scheduled_provider, a.encounter_type AS encounter_code,
         a.encounter_type_name AS encounter_name, d.patient_name AS patient,
         d.source_system || '-' || d.patient_number AS patient_number
  FROM appointment a
  JOIN dim_location l ON l.location_key = a.location_key
  JOIN dim_patient d ON d.patient_key = a.patient_key
  WHERE a.cancel_reason_key <= 1 AND lower(d.is_deceased) LIKE '%not%' AND d.is_discharged = 'No'
    AND d.discharge_reason <> '<Inactive>' AND a.appt_date >= DATE '2024-07-01'
    AND a.appt_status NOT IN ('PRN', 'DISCHARGED') AND l.region_active = 1 AND l.practice_active = 1
    AND a.encounter_type NOT IN ('Anc', 'NA', '<No Value Provided>')
), sched AS (
  SELECT * FROM (
    SELECT person_id, region, company, practice, facility, scheduled_provider, encounter_code, encounter_name,
           patient, patient_number,
           min(CASE WHEN appt_date > DATE '2026-07-01' THEN appt_date END) OVER (PARTITION BY person_id) AS next_appt,
           max(CASE WHEN appt_date <= DATE '2026-07-01' THEN appt_date END) OVER (PARTITION BY person_id) AS last_sched_appt,
           row_number() OVER (PARTITION BY person_id ORDER BY
             CASE WHEN appt_date <= DATE '2026-07-01' THEN 0 ELSE 1 END,
             CASE WHEN appt_date <= DATE '2026-07-01' THEN appt_date END DESC,
             CASE WHEN appt_date > DATE '2026-07-01' THEN appt_date END ASC,
             appointment_id DESC) AS rn
    FROM elig WHERE status_category IN ('Scheduled', 'Confirmed')
  ) WHERE rn = 1
), seen AS (
  SELECT * FROM (
    SELECT person_id, region, company, practice, facility, scheduled_provider, encounter_code, encounter_name,
           patient, patient_number, max(appt_date) OVER (PARTITION BY person_id) AS last_seen_appt,
           row_number() OVER (PARTITION BY person_id ORDER BY appt_date DESC, appointment_id DESC) AS rn
    FROM elig WHERE status_category = 'Seen' AND appt_date <= DATE '2026-07-01'
  ) WHERE rn = 1
), act AS (
  SELECT CASE WHEN v.rn IS NOT NULL THEN v.region ELSE s.region END AS region,
         CASE WHEN v.rn IS NOT NULL THEN v.company ELSE s.company END AS company,
         CASE WHEN v.rn IS NOT NULL THEN v.practice ELSE s.practice END AS practice,
         CASE WHEN v.rn IS NOT NULL THEN v.facility ELSE s.facility END AS facility,
         CASE WHEN v.rn IS NOT NULL THEN v.scheduled_provider ELSE s.scheduled_provider END AS scheduled_provider,
         CASE WHEN v.rn IS NOT NULL THEN v.patient ELSE s.patient END AS patient,
         CASE WHEN v.rn IS NOT NULL THEN v.patient_number ELSE s.patient_number END AS patient_number,
         CASE WHEN v.rn IS NOT NULL THEN v.encounter_code ELSE s.encounter_code END AS encounter_code,
         CASE WHEN v.rn IS NOT NULL THEN v.encounter_name ELSE s.encounter_name END AS encounter_name,
         strftime(v.last_seen_appt, '%Y%m') AS last_appt_month, v.last_seen_appt AS last_appt, s.next_appt,
         strftime(s.last_sched_appt, '%Y%m') AS last_sched_appt_month, s.last_sched_appt,
         v.last_seen_appt IS NOT NULL AND 12 * (year(v.last_seen_appt) - 2026) + month(v.last_seen_appt) - 7 >= -12 AS recent,
         v.last_seen_appt IS NOT NULL AS seen_, s.next_appt IS NOT NULL AS fut, s.last_sched_appt IS NOT NULL AS past_s
  FROM sched s FULL OUTER JOIN seen v ON s.person_id = v.person_id
), act_out AS (
  SELECT region, company, practice, facility, scheduled_provider, patient, patient_number, encounter_code,
         encounter_name, last_appt_month, last_appt, next_appt, last_sched_appt_month, last_sched_appt,
         (recent AND NOT fut)::INTEGER AS recent_no_appt_cnt,
         (seen_ AND NOT recent AND NOT fut)::INTEGER AS inactive_patient_cnt,
         (past_s AND NOT seen_ AND NOT fut)::INTEGER AS never_seen_cnt,
         (NOT fut)::INTEGER AS no_future_appt_cnt,
         (recent OR fut)::INTEGER AS active_patient_cnt,
         1 AS total_patient_cnt,
         recent::INTEGER AS total_recent_cnt,
         (seen_ AND NOT recent)::INTEGER AS total_inactive_cnt,
         ((past_s OR fut) AND NOT seen_)::INTEGER AS total_not_seen_cnt
  FROM act
)
SELECT * FROM act_out
