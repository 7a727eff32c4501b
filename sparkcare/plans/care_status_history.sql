-- Care status at each month end up to June 2024, from the latest clinical row dated by then.
WITH clinical AS (
    SELECT * FROM hiv_summary WHERE is_clinical_encounter = 1 AND encounter_datetime < TIMESTAMP '2024-07-01'
), ends AS (
    SELECT person_id, CAST(last_day(CAST(m AS DATE)) AS DATE) AS endDate
    FROM (SELECT person_id, unnest(generate_series(date_trunc('month', min(encounter_datetime)), TIMESTAMP '2024-06-01', INTERVAL 1 MONTH)) AS m
          FROM clinical GROUP BY person_id)
), latest AS (
    SELECT e.endDate, c.* FROM ends e JOIN clinical c ON c.person_id = e.person_id AND CAST(c.encounter_datetime AS DATE) <= e.endDate
    QUALIFY row_number() OVER (PARTITION BY e.person_id, e.endDate
        ORDER BY c.encounter_datetime DESC, c.encounter_id DESC, c.date_created DESC NULLS LAST, c.location_id NULLS FIRST,
                 c.last_non_transit_location_id NULLS FIRST, c.visit_type NULLS FIRST, c.rtc_date NULLS FIRST, c.death_date NULLS FIRST,
                 c.transfer_out_date NULLS FIRST, c.cur_arv_meds NULLS FIRST) = 1
), status AS (
    SELECT l.person_id AS PatientPK, l.endDate,
           CASE WHEN l.visit_type IN (23, 24, 43, 80, 118, 119, 120, 123, 124, 129) THEN home.mfl_code ELSE here.mfl_code END AS SiteCode,
           trunc((epoch_us(CAST(l.endDate AS TIMESTAMP)) - epoch_us(coalesce(l.rtc_date, l.encounter_datetime + INTERVAL 28 DAY))) / 86400000000.0) AS d,
           CASE WHEN l.death_date < date_trunc('month', l.endDate) THEN 'dead'
                WHEN date_trunc('month', l.transfer_out_date) < date_trunc('month', l.endDate) THEN 'transfer_out'
                WHEN d <= 28 THEN 'active' WHEN d <= 90 THEN 'defaulter' WHEN d > 90 THEN 'ltfu' ELSE 'unknown' END AS StatusAtCCC,
           l.encounter_datetime AS LastVisit, l.rtc_date, CASE WHEN l.cur_arv_meds IS NULL THEN 0 ELSE 1 END AS OnART
    FROM latest l
    JOIN locations here ON here.location_id = l.location_id AND here.mfl_code IS NOT NULL
    JOIN locations home ON home.location_id = l.last_non_transit_location_id
)
SELECT s.PatientPK, s.endDate, s.SiteCode, s.StatusAtCCC, p.StatusAtCCC AS PreviousStatus, s.LastVisit, s.rtc_date, s.OnART
FROM status s LEFT JOIN status p ON p.PatientPK = s.PatientPK AND p.endDate = CAST(date_trunc('month', s.endDate) AS DATE) - 1
