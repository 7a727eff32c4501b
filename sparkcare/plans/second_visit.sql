-- First clinical encounter after the ART start day within the first half of 2024.
SELECT person_id,
       arg_min(scheduled_visit, row(encounter_datetime, encounter_id))
           FILTER (WHERE scheduled_visit IS NOT NULL) AS tx_second_visit_status,
       min(encounter_datetime) AS tx_second_visit_date_time
FROM hiv_summary
WHERE is_clinical_encounter = 1
  AND encounter_datetime BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
  AND CAST(encounter_datetime AS DATE) > CAST(arv_first_regimen_start_date AS DATE)
GROUP BY person_id
