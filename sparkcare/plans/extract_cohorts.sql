-- The patients each extract's build is seeded with from 2024-06-01.
WITH enc AS (SELECT * FROM encounter WHERE voided = 0),
o AS (SELECT * FROM obs WHERE voided = 0),
latest AS (
    SELECT DISTINCT person_id FROM hiv_summary WHERE is_clinical_encounter = 1 AND next_clinical_datetime_hiv IS NULL
)
SELECT DISTINCT extract, person_id FROM (
    SELECT 'patients' AS extract, person_id FROM latest
    UNION ALL SELECT 'patient_art', person_id FROM latest
    UNION ALL SELECT 'adverse_events', person_id FROM latest
    UNION ALL SELECT 'visits', person_id FROM hiv_summary WHERE date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'pharmacy', person_id FROM hiv_summary
        WHERE date_created >= TIMESTAMP '2024-06-01' AND cur_arv_meds IS NOT NULL
    UNION ALL SELECT 'labs', person_id FROM o
        WHERE concept_id IN (856, 730, 5497) AND date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'depression_screening', person_id FROM o
        WHERE concept_id BETWEEN 7806 AND 7815 AND date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'baselines', person_id FROM hiv_summary
        WHERE encounter_datetime >= TIMESTAMP '2024-06-01'
          AND (arv_first_regimen_start_date IS NOT NULL OR enrollment_date IS NOT NULL)
    UNION ALL SELECT 'defaulter_tracing', patient_id FROM enc
        WHERE encounter_type = 21 AND date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'covid', patient_id FROM enc
        WHERE encounter_type = 208 AND date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'tb_screening', person_id FROM hiv_summary
        WHERE encounter_type IN (1, 2) AND encounter_datetime >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'adherence_counselling', patient_id FROM enc
        WHERE encounter_type IN (2, 106, 110, 129) AND encounter_datetime >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'gbv_screening', patient_id FROM enc
        WHERE encounter_type = 243 AND date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'contact_listing', patient_id FROM enc
        WHERE encounter_type = 243 AND date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'alcohol_screening', o.person_id FROM o JOIN enc e ON e.encounter_id = o.encounter_id
        WHERE o.concept_id = 5319 AND e.encounter_type = 1 AND o.date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'allergies', o.person_id FROM o JOIN enc e ON e.encounter_id = o.encounter_id
        WHERE (o.concept_id BETWEEN 1120 AND 1129 OR o.concept_id IN (6011, 6012, 6042))
          AND e.encounter_type IN (1, 106) AND o.obs_datetime >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT 'ovc_visits', patient_id FROM patient_program
        WHERE voided = 0 AND program_id = 2 AND date_created >= TIMESTAMP '2024-06-01'
          AND (location_id IS NULL OR location_id <> 195)
) WHERE person_id IS NOT NULL
