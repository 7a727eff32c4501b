-- Site docket of PHQ-9 screening for all sites.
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
), answers AS (
    SELECT o.* FROM obs o JOIN encounter e ON e.encounter_id = o.encounter_id
    WHERE o.voided = 0 AND e.voided = 0
), visits AS (
    SELECT h.PatientPK, s.SiteCode, h.PatientID, s.FacilityName, e.encounter_id AS VisitID,
           e.encounter_datetime AS VisitDate, e.encounter_type
    FROM encounter e JOIN header h ON h.PatientPK = e.patient_id JOIN sites s ON s.location_id = e.location_id
    WHERE e.voided = 0
), items AS (
    SELECT encounter_id,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7806)) AS INTEGER) AS PHQ9_1,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7807)) AS INTEGER) AS PHQ9_2,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7808)) AS INTEGER) AS PHQ9_3,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7809)) AS INTEGER) AS PHQ9_4,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7810)) AS INTEGER) AS PHQ9_5,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7811)) AS INTEGER) AS PHQ9_6,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7812)) AS INTEGER) AS PHQ9_7,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7813)) AS INTEGER) AS PHQ9_8,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7814)) AS INTEGER) AS PHQ9_9,
           CAST(round(arg_min(value_numeric, obs_id) FILTER (WHERE concept_id = 7815)) AS INTEGER) AS total,
           count(*) FILTER (WHERE concept_id BETWEEN 7806 AND 7814) AS item_answers
    FROM answers WHERE concept_id BETWEEN 7806 AND 7815 GROUP BY encounter_id
), x AS (
    SELECT v.PatientPK, v.SiteCode, v.PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, v.FacilityName, v.VisitID, v.VisitDate,
           i.PHQ9_1, i.PHQ9_2, i.PHQ9_3, i.PHQ9_4, i.PHQ9_5, i.PHQ9_6, i.PHQ9_7, i.PHQ9_8, i.PHQ9_9,
           i.total AS PHQ9Score, i.total AS PHQ9Rating, TIMESTAMP '2024-07-01 00:00:00' AS DateCreated
    FROM visits v JOIN items i ON i.encounter_id = v.VisitID
    WHERE v.encounter_type IN (105, 106, 110, 129, 140, 163, 191) AND i.item_answers > 0
), y AS (
    SELECT PatientPK,
       SiteCode,
       PatientID,
       VisitID,
       VisitDate,
       CASE WHEN PHQ9_1 = 0 THEN 'Not at all' WHEN PHQ9_1 = 1 THEN 'Several days' WHEN PHQ9_1 = 2 THEN 'More than half' WHEN PHQ9_1 = 3 THEN 'Nearly everyday' END AS PHQ9_1,
       CASE WHEN PHQ9_2 = 0 THEN 'Not at all' WHEN PHQ9_2 = 1 THEN 'Several days' WHEN PHQ9_2 = 2 THEN 'More than half' WHEN PHQ9_2 = 3 THEN 'Nearly everyday' END AS PHQ9_2,
       CASE WHEN PHQ9_3 = 0 THEN 'Not at all' WHEN PHQ9_3 = 1 THEN 'Several days' WHEN PHQ9_3 = 2 THEN 'More than half' WHEN PHQ9_3 = 3 THEN 'Nearly everyday' END AS PHQ9_3,
       CASE WHEN PHQ9_4 = 0 THEN 'Not at all' WHEN PHQ9_4 = 1 THEN 'Several days' WHEN PHQ9_4 = 2 THEN 'More than half' WHEN PHQ9_4 = 3 THEN 'Nearly everyday' END AS PHQ9_4,
       CASE WHEN PHQ9_5 = 0 THEN 'Not at all' WHEN PHQ9_5 = 1 THEN 'Several days' WHEN PHQ9_5 = 2 THEN 'More than half' WHEN PHQ9_5 = 3 THEN 'Nearly everyday' END AS PHQ9_5,
       CASE WHEN PHQ9_6 = 0 THEN 'Not at all' WHEN PHQ9_6 = 1 THEN 'Several days' WHEN PHQ9_6 = 2 THEN 'More than half' WHEN PHQ9_6 = 3 THEN 'Nearly everyday' END AS PHQ9_6,
       CASE WHEN PHQ9_7 = 0 THEN 'Not at all' WHEN PHQ9_7 = 1 THEN 'Several days' WHEN PHQ9_7 = 2 THEN 'More than half' WHEN PHQ9_7 = 3 THEN 'Nearly everyday' END AS PHQ9_7,
       CASE WHEN PHQ9_8 = 0 THEN 'Not at all' WHEN PHQ9_8 = 1 THEN 'Several days' WHEN PHQ9_8 = 2 THEN 'More than half' WHEN PHQ9_8 = 3 THEN 'Nearly everyday' END AS PHQ9_8,
       CASE WHEN PHQ9_9 = 0 THEN 'Not at all' WHEN PHQ9_9 = 1 THEN 'Several days' WHEN PHQ9_9 = 2 THEN 'More than half' WHEN PHQ9_9 = 3 THEN 'Nearly everyday' END AS PHQ9_9,
       PHQ9Score,
       CASE WHEN PHQ9Score BETWEEN 0 AND 4 THEN 'Depression unlikely' WHEN PHQ9Score BETWEEN 5 AND 9 THEN 'Mild depression' WHEN PHQ9Score BETWEEN 10 AND 14 THEN 'Moderate depression' WHEN PHQ9Score BETWEEN 15 AND 19 THEN 'Moderate severe depression' WHEN PHQ9Score BETWEEN 20 AND 27 THEN 'Severe depression' END AS PHQ9Rating
    FROM x
)
SELECT * FROM y
QUALIFY row_number() OVER (PARTITION BY VisitID ORDER BY PatientPK NULLS FIRST, SiteCode NULLS FIRST, PatientID NULLS FIRST, VisitID NULLS FIRST, VisitDate NULLS FIRST, PHQ9_1 NULLS FIRST, PHQ9_2 NULLS FIRST, PHQ9_3 NULLS FIRST, PHQ9_4 NULLS FIRST, PHQ9_5 NULLS FIRST, PHQ9_6 NULLS FIRST, PHQ9_7 NULLS FIRST, PHQ9_8 NULLS FIRST, PHQ9_9 NULLS FIRST, PHQ9Score NULLS FIRST, PHQ9Rating NULLS FIRST) = 1
