-- Packed lab result texts as one row per recorded concept and value, repeats kept.
WITH body AS (
    SELECT person_id, location_id, test_datetime, date_created,
           regexp_replace(regexp_replace(obs, '^!!', ''), '!!$', '') AS body
    FROM lab_obs WHERE obs IS NOT NULL AND obs <> ''
), entries AS (
    SELECT person_id, location_id, test_datetime, date_created, i AS position, string_split(body, '!! ## !!')[i] AS entry
    FROM body, range(1, len(string_split(body, '!! ## !!')) + 1) t(i)
)
SELECT person_id, location_id, test_datetime, CAST(position AS INTEGER) AS position,
       TRY_CAST(substr(entry, 1, strpos(entry, '=') - 1) AS INTEGER) AS concept_id,
       substr(entry, strpos(entry, '=') + 1) AS value,
       TRY_CAST(substr(entry, strpos(entry, '=') + 1) AS DOUBLE) AS value_number,
       date_created
FROM entries
WHERE strpos(entry, '=') > 0 AND TRY_CAST(substr(entry, 1, strpos(entry, '=') - 1) AS INTEGER) IS NOT NULL
