-- Latest outreach encounter in the first half of 2024 and its latest recorded care-status code.
SELECT person_id,
       arg_max(patient_care_status, row(encounter_datetime, encounter_id))
           FILTER (WHERE patient_care_status IS NOT NULL) AS last_out_reach_visit_status,
       max(encounter_datetime) AS last_out_reach_visit_date
FROM hiv_summary
WHERE encounter_type = 21
  AND encounter_datetime BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
GROUP BY person_id
