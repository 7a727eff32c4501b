-- Latest usable demographic answers per person from forms in the first half of 2024.
WITH answers AS (
    SELECT o.obs_id, o.concept_id, e.patient_id AS person_id, e.encounter_id, e.encounter_datetime,
           CASE WHEN o.concept_id = 5573 THEN
                    CASE WHEN o.value_numeric = floor(o.value_numeric) THEN CAST(CAST(o.value_numeric AS BIGINT) AS VARCHAR)
                         ELSE CAST(o.value_numeric AS VARCHAR) END
                ELSE CAST(o.value_coded AS VARCHAR) END AS v
    FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
    WHERE o.voided = 0 AND e.voided = 0
      AND e.encounter_datetime BETWEEN TIMESTAMP '2024-01-01' AND TIMESTAMP '2024-06-30'
      AND o.concept_id IN (1605, 1054, 1972, 5573, 6596, 7369, 6096)
      AND (o.concept_id = 5573 OR o.value_coded IS NULL OR o.value_coded NOT IN (1175, 1067))
), usable AS (
    SELECT * FROM answers WHERE v IS NOT NULL
), latest AS (
    SELECT person_id, concept_id, max(row(encounter_datetime, encounter_id)) AS latest_enc
    FROM usable GROUP BY person_id, concept_id
), texts AS (
    SELECT u.person_id, u.concept_id, string_agg(u.v, ' ## ' ORDER BY u.obs_id) AS v
    FROM usable u JOIN latest l ON l.person_id = u.person_id AND l.concept_id = u.concept_id
    WHERE row(u.encounter_datetime, u.encounter_id) = l.latest_enc
    GROUP BY u.person_id, u.concept_id
), wide AS (
    SELECT person_id,
           max(v) FILTER (WHERE concept_id = 1605) AS last_education_level,
           max(v) FILTER (WHERE concept_id = 1054) AS last_marital_status,
           max(v) FILTER (WHERE concept_id = 1972) AS last_occupation,
           max(v) FILTER (WHERE concept_id = 5573) AS last_number_of_siblings,
           max(v) FILTER (WHERE concept_id = 6596) AS last_child_disclosure_status,
           max(v) FILTER (WHERE concept_id = 7369) AS last_nutrition_status,
           max(v) FILTER (WHERE concept_id = 6096) AS last_discordant_couple
    FROM texts GROUP BY person_id
)
SELECT * FROM wide WHERE coalesce(last_marital_status, last_occupation, last_number_of_siblings, last_child_disclosure_status, last_nutrition_status, last_discordant_couple) IS NOT NULL
