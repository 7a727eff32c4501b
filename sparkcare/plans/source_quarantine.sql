-- Faults of non-voided encounters and observations, one row each.
WITH e AS (SELECT * FROM encounter WHERE voided = 0), o AS (SELECT * FROM obs WHERE voided = 0),
numbered AS (
    SELECT *, min(obs_id) OVER (PARTITION BY person_id, encounter_id, obs_group_id, concept_id, value_coded, value_numeric, value_datetime,
                                             value_text, value_drug, value_modifier) AS first_id FROM o
)
SELECT 'encounter' AS source, encounter_id AS record_id, 'unknown person' AS fault, patient_id AS person_id FROM e
WHERE patient_id NOT IN (SELECT person_id FROM person)
UNION ALL
SELECT 'encounter', encounter_id, 'double entry', patient_id FROM e
WHERE EXISTS (SELECT 1 FROM e f WHERE f.patient_id = e.patient_id AND f.encounter_type = e.encounter_type
                                  AND f.encounter_datetime = e.encounter_datetime AND f.encounter_id < e.encounter_id)
UNION ALL
SELECT 'obs', obs_id, 'unknown person', person_id FROM o WHERE person_id NOT IN (SELECT person_id FROM person)
UNION ALL
SELECT 'obs', obs_id, 'unknown encounter', person_id FROM o
WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounter)
UNION ALL
SELECT 'obs', obs_id, 'other person', person_id FROM o JOIN encounter v USING (encounter_id) WHERE v.patient_id <> o.person_id
UNION ALL
SELECT 'obs', obs_id, 'early date', person_id FROM o JOIN encounter v USING (encounter_id)
WHERE CAST(o.obs_datetime AS DATE) < CAST(v.encounter_datetime AS DATE)
UNION ALL
SELECT 'obs', obs_id, 'repeated answer', person_id FROM numbered
WHERE first_id < obs_id AND (value_coded IS NOT NULL OR value_numeric IS NOT NULL OR value_datetime IS NOT NULL OR value_text IS NOT NULL
                             OR value_drug IS NOT NULL OR value_modifier IS NOT NULL)
UNION ALL
SELECT 'obs', obs_id, 'number as text', person_id FROM o
WHERE value_numeric IS NULL AND regexp_full_match(value_text, '[0-9]+,[0-9]+')
