-- The patient mapping in force at each current order's date: all versions of the patient are tried for every order.
WITH orders AS ({incremental_order_load}),
chosen AS (
  SELECT * FROM patient_xwalk
  QUALIFY row_number() OVER (PARTITION BY source_patient_id, billing_patient_id, last_updated
                             ORDER BY active DESC, match_confidence DESC, match_method DESC, source_mrn DESC,
                                      billing_mrn DESC, source_system DESC) = 1
), versions AS (
  SELECT *, lead(last_updated) OVER (PARTITION BY source_patient_id, billing_patient_id ORDER BY last_updated) AS valid_to
  FROM chosen
)
SELECT o.order_id, o.patient_id, o.order_date, v.billing_patient_id, v.match_confidence, v.last_updated AS valid_from, v.valid_to
FROM orders o LEFT JOIN versions v
  ON v.source_patient_id = o.patient_id AND v.active AND v.last_updated <= o.order_date
  AND (v.valid_to IS NULL OR v.valid_to > o.order_date)
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.last_updated DESC NULLS LAST, v.match_confidence DESC,
                           v.billing_patient_id) = 1
