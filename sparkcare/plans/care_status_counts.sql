-- Patients per site and care status at the end of June 2024.
WITH latest AS (
    SELECT unnest(arg_max(h, row(h.encounter_datetime, h.encounter_id,
                                 coalesce(h.date_created, TIMESTAMP '0001-01-01'))))
    FROM hiv_summary h
    WHERE is_clinical_encounter = 1 AND next_clinical_datetime_hiv IS NULL
    GROUP BY person_id
), located AS (
    SELECT l.*, here.mfl_code AS here_code, home.mfl_code AS home_code,
           coalesce(l.rtc_date, l.encounter_datetime + INTERVAL 28 DAY) AS due
    FROM latest l
    JOIN locations here ON here.location_id = l.location_id AND here.mfl_code IS NOT NULL
    JOIN locations home ON home.location_id = l.last_non_transit_location_id
), status AS (
    SELECT person_id,
           CAST(CASE WHEN visit_type IN (23, 24, 43, 80, 118, 119, 120, 123, 124, 129) THEN home_code
                     ELSE here_code END AS INTEGER) AS SiteCode,
           CASE WHEN death_date < TIMESTAMP '2024-06-01' THEN 'dead'
                WHEN date_trunc('month', transfer_out_date) < TIMESTAMP '2024-06-01' THEN 'transfer_out'
                WHEN d <= 28 THEN 'active'
                WHEN d BETWEEN 29 AND 90 THEN 'defaulter'
                WHEN d > 90 THEN 'ltfu'
                ELSE 'unknown' END AS StatusAtCCC
    FROM (SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2024-06-30 00:00:00') - epoch_us(due)) / 86400000000.0)
                         AS BIGINT) AS d FROM located)
)
SELECT SiteCode, StatusAtCCC, count(DISTINCT person_id) AS patients
FROM status GROUP BY SiteCode, StatusAtCCC
