-- People with any feed row created, changed or voided on or after 2024-06-01.
SELECT DISTINCT person_id FROM (
    SELECT patient_id AS person_id FROM encounter
    WHERE date_created >= TIMESTAMP '2024-06-01' OR date_changed >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT person_id FROM obs WHERE date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT person_id FROM hiv_summary WHERE date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT person_id FROM lab_obs
    WHERE date_created >= TIMESTAMP '2024-06-01' OR max_date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT person_id FROM person
    WHERE date_created >= TIMESTAMP '2024-06-01' OR date_changed >= TIMESTAMP '2024-06-01'
       OR date_voided >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT person_id FROM person_name WHERE date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT person_id FROM person_attribute
    WHERE date_created >= TIMESTAMP '2024-06-01' OR date_changed >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT patient_id FROM patient_identifier WHERE date_created >= TIMESTAMP '2024-06-01'
    UNION ALL SELECT patient_id FROM patient_program WHERE date_created >= TIMESTAMP '2024-06-01'
) WHERE person_id IS NOT NULL
