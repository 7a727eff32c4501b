-- Absences of more than 28 days past the expected return, up to 30 June 2024.
WITH rows AS (
    SELECT *, CAST(encounter_datetime AS DATE) AS day FROM hiv_summary WHERE encounter_datetime < TIMESTAMP '2024-07-01'
), days AS (
    SELECT person_id, day, max(CAST(coalesce(rtc_date, encounter_datetime + INTERVAL 28 DAY) AS DATE)) AS expected_return,
           min(location_id) AS location_id
    FROM rows WHERE encounter_type <> 21 GROUP BY person_id, day
), ahead AS (
    SELECT *, lead(day) OVER (PARTITION BY person_id ORDER BY day) AS return_visit FROM days
), away AS (
    SELECT *, datediff('day', expected_return, coalesce(return_visit, DATE '2024-06-30')) AS late FROM ahead
)
SELECT a.person_id, a.day AS last_visit, a.expected_return, a.return_visit, CAST(a.late AS INTEGER) AS days_late, a.location_id,
       (SELECT count(DISTINCT t.encounter_id) FROM rows t WHERE t.person_id = a.person_id AND t.encounter_type = 21
            AND t.day > a.day AND (a.return_visit IS NULL OR t.day < a.return_visit)) AS tracing_attempts,
       (SELECT min(t.day) FROM rows t WHERE t.person_id = a.person_id AND t.encounter_type = 21
            AND t.day > a.day AND (a.return_visit IS NULL OR t.day < a.return_visit)) AS first_tracing,
       CASE WHEN a.return_visit IS NOT NULL THEN 'returned'
            WHEN a.person_id IN (SELECT person_id FROM rows WHERE death_date IS NOT NULL) THEN 'dead'
            WHEN a.person_id IN (SELECT person_id FROM rows WHERE transfer_out_date IS NOT NULL) THEN 'transfer_out'
            ELSE 'lost' END AS outcome
FROM away a WHERE a.late > 28
