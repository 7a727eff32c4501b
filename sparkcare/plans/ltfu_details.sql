-- Loss-to-follow-up line list for the first half of 2024 with a period-end care status.
WITH sel AS (
    SELECT * FROM hiv_summary
    WHERE encounter_datetime BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
), latest AS (
    SELECT person_id,
           arg_max(rtc_date, row(encounter_datetime, encounter_id)) FILTER (WHERE rtc_date IS NOT NULL) AS last_rtc_date,
           arg_max(encounter_datetime, row(encounter_datetime, encounter_id)) AS last_encounter_datetime,
           arg_max(patient_care_status, row(encounter_datetime, encounter_id))
               FILTER (WHERE patient_care_status IS NOT NULL) AS patient_care_status,
           arg_max(death_date, row(encounter_datetime, encounter_id)) FILTER (WHERE death_date IS NOT NULL)
               AS last_death_date
    FROM sel GROUP BY person_id
)
SELECT person_id, last_encounter_datetime, last_rtc_date, last_rtc_date + INTERVAL 28 DAY AS after_28,
       last_death_date,
       CASE WHEN last_death_date < last_encounter_datetime THEN 'Wrong' ELSE '' END AS death_status,
       CASE WHEN patient_care_status = 159 OR last_death_date IS NOT NULL THEN 'DECEASED'
            WHEN patient_care_status = 9887 THEN 'Transfer Out'
            WHEN TIMESTAMP '2024-06-30' > last_rtc_date + INTERVAL 28 DAY THEN 'LTFU'
            ELSE 'Active' END AS care_status
FROM latest WHERE last_rtc_date IS NOT NULL
