-- Site docket of alcohol screening for all sites.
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
    SELECT encounter_id, arg_min(value_coded, obs_id) AS DrinkAlcohol
    FROM answers WHERE concept_id = 5319 GROUP BY encounter_id
), x AS (
    SELECT v.PatientPK, v.SiteCode, v.PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, v.FacilityName, v.VisitID, v.VisitDate, i.DrinkAlcohol, CAST(NULL AS INTEGER) AS Smoking, CAST(NULL AS INTEGER) AS DrugUse,
           TIMESTAMP '2024-07-01 00:00:00' AS DateCreated
    FROM visits v JOIN items i ON i.encounter_id = v.VisitID
    WHERE v.encounter_type = 1
), y AS (
    SELECT PatientPK,
       SiteCode,
       PatientID,
       VisitID,
       VisitDate,
       CASE WHEN DrinkAlcohol = 1090 THEN 'Never' WHEN DrinkAlcohol = 1091 THEN 'Monthly or less' WHEN DrinkAlcohol = 1092 THEN '2 to 4 times a month' WHEN DrinkAlcohol = 1093 THEN '2 to 3 times a week' WHEN DrinkAlcohol = 1094 THEN '4 or More Times a Week' WHEN DrinkAlcohol = 1095 THEN '4 or More Times a Week' END AS DrinkingAlcohol,
       Smoking,
       DrugUse
    FROM x
)
SELECT * FROM y
QUALIFY row_number() OVER (PARTITION BY VisitID ORDER BY PatientPK NULLS FIRST, SiteCode NULLS FIRST, PatientID NULLS FIRST, VisitID NULLS FIRST, VisitDate NULLS FIRST, DrinkingAlcohol NULLS FIRST, Smoking NULLS FIRST, DrugUse NULLS FIRST) = 1
