-- Every day between the first and last non-voided encounter with its Sunday-based year-week.
WITH span AS (
    SELECT CAST(min(encounter_datetime) AS DATE) AS lo, CAST(max(encounter_datetime) AS DATE) AS hi
    FROM encounter WHERE voided = 0
), days AS (
    SELECT CAST(d AS DATE) AS day FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) t(d)
    WHERE span.lo IS NOT NULL
), sundays AS (
    SELECT day, CAST(day - CAST(dayofweek(day) AS INTEGER) AS DATE) AS s FROM days
)
SELECT day, CAST(year(s) * 100 + floor((dayofyear(s) - 1) / 7) + 1 AS INTEGER) AS yearweek FROM sundays
