-- Latest clinical values of people who started ART in the first half of 2024.
SELECT person_id,
       arg_max(vl_1, row(encounter_datetime, encounter_id)) FILTER (WHERE vl_1 IS NOT NULL) AS last_vl_1,
       arg_max(vl_1_date, row(encounter_datetime, encounter_id)) FILTER (WHERE vl_1_date IS NOT NULL) AS last_vl_1_date,
       arg_max(vl_2, row(encounter_datetime, encounter_id)) FILTER (WHERE vl_2 IS NOT NULL) AS vl_2,
       arg_max(vl_2_date, row(encounter_datetime, encounter_id)) FILTER (WHERE vl_2_date IS NOT NULL) AS vl_2_date,
       arg_max(cd4_1, row(encounter_datetime, encounter_id)) FILTER (WHERE cd4_1 IS NOT NULL) AS cd4_1_latest,
       arg_max(cd4_1_date, row(encounter_datetime, encounter_id)) FILTER (WHERE cd4_1_date IS NOT NULL) AS cd4_1_date_latest,
       arg_max(enrollment_date, row(encounter_datetime, encounter_id)) FILTER (WHERE enrollment_date IS NOT NULL) AS enrollment_date,
       arg_max(arv_first_regimen_start_date, row(encounter_datetime, encounter_id))
           FILTER (WHERE arv_first_regimen_start_date IS NOT NULL) AS arv_first_regimen_start_date,
       arg_max(cur_arv_adherence, row(encounter_datetime, encounter_id)) FILTER (WHERE cur_arv_adherence IS NOT NULL) AS cur_arv_adherence,
       arg_max(cur_arv_meds, row(encounter_datetime, encounter_id)) FILTER (WHERE cur_arv_meds IS NOT NULL) AS cur_arv_meds,
       arg_max(cur_who_stage, row(encounter_datetime, encounter_id)) FILTER (WHERE cur_who_stage IS NOT NULL) AS cur_who_stage,
       arg_max(location_id, row(encounter_datetime, encounter_id)) FILTER (WHERE location_id IS NOT NULL) AS last_location,
       arg_max(encounter_type, row(encounter_datetime, encounter_id)) FILTER (WHERE encounter_type IS NOT NULL) AS last_encounter_type
FROM hiv_summary
WHERE arv_first_regimen_start_date BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
GROUP BY person_id
