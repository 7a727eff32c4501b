-- Every day between the first and last non-voided encounter labelled with its seven-day week from the start.
WITH span AS (
    SELECT CAST(min(encounter_datetime) AS DATE) AS lo, CAST(max(encounter_datetime) AS DATE) AS hi
    FROM encounter WHERE voided = 0
)
SELECT CAST(d AS DATE) AS day,
       'week_' || CAST(floor(datediff('day', span.lo, CAST(d AS DATE)) / 7) + 1 AS BIGINT) AS week
FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(d)
WHERE span.lo IS NOT NULL
