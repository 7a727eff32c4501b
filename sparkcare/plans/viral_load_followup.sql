-- High viral loads: repeat test, counselling sessions and whether the patient was suppressed again.
WITH latest AS (
    SELECT unnest(arg_max(h, row(h.encounter_datetime, h.encounter_id,
                                 coalesce(h.date_created, TIMESTAMP '0001-01-01'))))
    FROM hiv_summary h
    WHERE is_clinical_encounter = 1 AND next_clinical_datetime_hiv IS NULL
    GROUP BY person_id
), located AS (
    SELECT l.*,
           here.mfl_code AS here_code, here.facility_name AS here_name, home.mfl_code AS home_code,
           coalesce(l.rtc_date, l.encounter_datetime + INTERVAL 28 DAY) AS due
    FROM latest l
    JOIN locations here ON here.location_id = l.location_id AND here.mfl_code IS NOT NULL
    JOIN locations home ON home.location_id = l.last_non_transit_location_id
), timed AS (
    SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2024-06-30 00:00:00') - epoch_us(due)) / 86400000000.0) AS BIGINT) AS d
    FROM located
), status AS (
    SELECT person_id AS PatientPK,
           CAST(CASE WHEN visit_type IN (23, 24, 43, 80, 118, 119, 120, 123, 124, 129) THEN home_code
                     ELSE here_code END AS INTEGER) AS SiteCode,
           here_name AS FacilityName,
           encounter_datetime AS LastVisit,
           rtc_date,
           CASE WHEN death_date < TIMESTAMP '2024-06-01' THEN 'dead'
                WHEN date_trunc('month', transfer_out_date) < TIMESTAMP '2024-06-01' THEN 'transfer_out'
                WHEN d <= 28 THEN 'active'
                WHEN d BETWEEN 29 AND 90 THEN 'defaulter'
                WHEN d > 90 THEN 'ltfu'
                ELSE 'unknown' END AS StatusAtCCC
    FROM timed
), clinic AS (
    SELECT patient_id AS person_id, replace(min(identifier), '-', '') AS PatientID
    FROM patient_identifier WHERE voided = 0 AND identifier_type = 28 GROUP BY patient_id
), header AS (
    SELECT s.PatientPK, c.PatientID, s.SiteCode, s.FacilityName, s.StatusAtCCC, s.LastVisit
    FROM status s LEFT JOIN clinic c ON c.person_id = s.PatientPK
), sites AS (
    SELECT location_id, mfl_code AS SiteCode, facility_name AS FacilityName FROM locations WHERE mfl_code IS NOT NULL
), results AS (
    SELECT o.person_id AS PatientPK, CAST(o.obs_datetime AS DATE) AS day, max(CAST(round(o.value_numeric) AS INTEGER)) AS result
    FROM obs o JOIN header h ON h.PatientPK = o.person_id
    WHERE o.voided = 0 AND o.concept_id = 856 AND o.value_numeric IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, lag(result) OVER w AS before, lead(day) OVER w AS next_day, lead(result) OVER w AS next_result
    FROM results WINDOW w AS (PARTITION BY PatientPK ORDER BY day)
), episodes AS (
    SELECT n.*, (SELECT min(r.day) FROM results r WHERE r.PatientPK = n.PatientPK AND r.day > n.day AND r.result < 1000) AS suppressed
    FROM numbered n WHERE result >= 1000 AND (before IS NULL OR before < 1000)
), sessions AS (
    SELECT e.patient_id AS PatientPK, CAST(e.encounter_datetime AS DATE) AS day
    FROM encounter e JOIN header h ON h.PatientPK = e.patient_id JOIN sites s ON s.location_id = e.location_id
    WHERE e.voided = 0 AND e.encounter_type IN (2, 106, 110, 129) AND e.encounter_id IN (
        SELECT encounter_id FROM obs WHERE voided = 0 AND concept_id IN (10102, 10518, 10520, 10521, 10522, 10523, 10526, 10527, 10530))
)
SELECT e.PatientPK, h.SiteCode, e.day AS StartDate, e.result AS StartResult, e.next_day AS RepeatDate, e.next_result AS RepeatResult,
       e.suppressed AS SuppressedDate,
       (SELECT count(*) FROM sessions s WHERE s.PatientPK = e.PatientPK AND s.day >= e.day AND (e.suppressed IS NULL OR s.day < e.suppressed)) AS Sessions,
       (SELECT min(s.day) FROM sessions s WHERE s.PatientPK = e.PatientPK AND s.day >= e.day AND (e.suppressed IS NULL OR s.day < e.suppressed)) AS FirstSession,
       CASE WHEN e.suppressed IS NOT NULL THEN 'suppressed' WHEN e.next_day IS NOT NULL THEN 'still high' ELSE 'no repeat test' END AS Outcome
FROM episodes e JOIN header h ON h.PatientPK = e.PatientPK
