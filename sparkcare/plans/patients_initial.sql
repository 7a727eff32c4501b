-- First CD4, first regimen and ART-start location per person in the first half of 2024.
WITH sel AS (
    SELECT * FROM hiv_summary
    WHERE encounter_datetime BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
), cutoff AS (
    SELECT person_id,
           max(row(encounter_datetime, encounter_id))
               FILTER (WHERE CAST(arv_first_regimen_start_date AS DATE) = DATE '1900-01-01') AS cut
    FROM sel GROUP BY person_id
), firsts AS (
    SELECT person_id,
           arg_min(cd4_1, row(encounter_datetime, encounter_id)) FILTER (WHERE cd4_1 IS NOT NULL) AS enrollment_cd4_1,
           arg_min(cd4_1_date, row(encounter_datetime, encounter_id))
               FILTER (WHERE cd4_1_date IS NOT NULL) AS enrollment_cd4_1_date,
           arg_min(cur_arv_meds, row(encounter_datetime, encounter_id))
               FILTER (WHERE cur_arv_meds IS NOT NULL) AS first_arv_meds
    FROM sel GROUP BY person_id
), start_loc AS (
    SELECT s.person_id, arg_min(s.location_id, row(s.encounter_datetime, s.encounter_id)) AS arv_start_location
    FROM sel s JOIN cutoff c ON c.person_id = s.person_id
    WHERE s.location_id IS NOT NULL AND (c.cut IS NULL OR row(s.encounter_datetime, s.encounter_id) > c.cut)
    GROUP BY s.person_id
)
SELECT f.person_id, f.enrollment_cd4_1, f.enrollment_cd4_1_date, f.first_arv_meds, l.arv_start_location
FROM firsts f LEFT JOIN start_loc l ON l.person_id = f.person_id
