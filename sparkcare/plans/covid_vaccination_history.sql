-- Per COVID-19 assessment from 2022-04-01: dose dates and vaccines, booster date and status known so far.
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
), assessments AS (
    SELECT h.PatientPK, l.mfl_code AS SiteCode, h.PatientID, e.encounter_id AS VisitID,
           e.encounter_datetime AS Covid19AssessmentDate
    FROM encounter e
    JOIN header h ON h.PatientPK = e.patient_id
    LEFT JOIN locations l ON l.location_id = e.location_id
    WHERE e.voided = 0 AND e.encounter_type = 208 AND e.encounter_datetime >= TIMESTAMP '2022-04-01'
      AND e.patient_id NOT IN (SELECT person_id FROM person_attribute
                               WHERE voided = 0 AND person_attribute_type_id = 28 AND lower(value) = 'true')
), groups AS (
    SELECT o.obs_id AS group_id, o.concept_id AS group_concept, o.encounter_id AS VisitID
    FROM obs o WHERE o.voided = 0 AND o.concept_id IN (1390, 1944)
      AND o.encounter_id IN (SELECT VisitID FROM assessments)
), children AS (
    SELECT c.* FROM obs c WHERE c.voided = 0 AND c.obs_group_id IS NOT NULL
      AND c.concept_id IN (10485, 10958, 984, 2300, 11906)
), numbered AS (
    SELECT g.*, (SELECT first(c.value_numeric ORDER BY c.obs_id) FROM children c
                 WHERE c.obs_group_id = g.group_id AND c.concept_id = 10485) AS dose
    FROM groups g
), doses AS (
    SELECT g.VisitID,
           first(c.value_datetime ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1390 AND c.concept_id = 10958 AND g.dose = 1) AS DateGivenFirstDose,
           CAST(first(c.value_coded ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1390 AND c.concept_id = 984 AND g.dose = 1) AS VARCHAR) AS FirstDoseVaccineAdministered,
           first(c.value_datetime ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1390 AND c.concept_id = 10958 AND g.dose = 2) AS DateGivenSecondDose,
           CAST(first(c.value_coded ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1390 AND c.concept_id = 984 AND g.dose = 2) AS VARCHAR) AS SecondDoseVaccineAdministered,
           first(c.value_datetime ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1944 AND c.concept_id = 10958) AS BoosterDoseDate,
           CAST(coalesce(first(c.value_coded ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1390 AND c.concept_id = 2300 AND g.dose = 2), first(c.value_coded ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1390 AND c.concept_id = 2300 AND g.dose = 1)) AS VARCHAR)
               AS status
    FROM numbered g JOIN children c ON c.obs_group_id = g.group_id
    GROUP BY g.VisitID
), rows AS (
    SELECT a.*, d.DateGivenFirstDose, d.FirstDoseVaccineAdministered, d.DateGivenSecondDose,
           d.SecondDoseVaccineAdministered, d.BoosterDoseDate, d.status
    FROM assessments a LEFT JOIN doses d ON d.VisitID = a.VisitID
)
SELECT PatientPK, CAST(SiteCode AS INTEGER) AS SiteCode, PatientID, VisitID, Covid19AssessmentDate,
       lead(Covid19AssessmentDate) OVER (PARTITION BY PatientPK ORDER BY Covid19AssessmentDate, VisitID)
           AS NextCovidAssessmentDate,
       first(DateGivenFirstDose IGNORE NULLS) OVER (PARTITION BY PatientPK ORDER BY Covid19AssessmentDate, VisitID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DateGivenFirstDose,
       first(FirstDoseVaccineAdministered IGNORE NULLS) OVER (PARTITION BY PatientPK ORDER BY Covid19AssessmentDate, VisitID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS FirstDoseVaccineAdministered,
       first(DateGivenSecondDose IGNORE NULLS) OVER (PARTITION BY PatientPK ORDER BY Covid19AssessmentDate, VisitID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DateGivenSecondDose,
       first(SecondDoseVaccineAdministered IGNORE NULLS) OVER (PARTITION BY PatientPK ORDER BY Covid19AssessmentDate, VisitID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS SecondDoseVaccineAdministered,
       first(BoosterDoseDate IGNORE NULLS) OVER (PARTITION BY PatientPK ORDER BY Covid19AssessmentDate, VisitID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BoosterDoseDate,
       CASE WHEN bool_or(coalesce(status = '2208', false)) OVER (PARTITION BY PatientPK ORDER BY Covid19AssessmentDate, VisitID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) THEN '2208'
            ELSE first(status IGNORE NULLS) OVER (PARTITION BY PatientPK ORDER BY Covid19AssessmentDate, VisitID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS VaccinationStatus
FROM rows
