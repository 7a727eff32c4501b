-- Each non-voided encounter's non-voided answers packed as '!!concept=value!!' entries joined by ' ## '.
WITH answers AS (
    SELECT encounter_id, concept_id, value_coded, obs_id, obs_datetime, date_created,
           coalesce(CAST(value_coded AS VARCHAR),
                    CASE WHEN value_numeric = floor(value_numeric) AND abs(value_numeric) < 1e15
                         THEN CAST(CAST(value_numeric AS BIGINT) AS VARCHAR)
                         ELSE CAST(value_numeric AS VARCHAR) END,
                    strftime(value_datetime, '%Y-%m-%d %H:%M:%S'),
                    value_text,
                    CAST(value_drug AS VARCHAR),
                    value_modifier, '') AS v
    FROM obs WHERE voided = 0 AND encounter_id IS NOT NULL
), packed AS (
    SELECT encounter_id,
           string_agg('!!' || CAST(concept_id AS VARCHAR) || '=' || v || '!!', ' ## '
                      ORDER BY concept_id, value_coded NULLS FIRST, obs_id) AS obs,
           string_agg(coalesce(strftime(obs_datetime, '%Y-%m-%d %H:%M:%S'), ''), ' ## '
                      ORDER BY concept_id, value_coded NULLS FIRST, obs_id) AS obs_datetimes,
           max(date_created) AS max_date_created
    FROM answers GROUP BY encounter_id
)
SELECT e.encounter_id, e.patient_id AS person_id, e.encounter_datetime, e.encounter_type, e.location_id,
       p.obs, p.obs_datetimes, p.max_date_created
FROM encounter e JOIN packed p ON p.encounter_id = e.encounter_id
WHERE e.voided = 0
