-- COVID-19 assessments with what is known up to each, for all sites.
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
           coalesce(first(c.value_coded ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1390 AND c.concept_id = 11906 AND g.dose = 2),
                    first(c.value_coded ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1390 AND c.concept_id = 11906 AND g.dose = 1)) AS verified,
           first(c.value_coded ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1944 AND c.concept_id = 984 AND g.dose = 1) AS booster_vaccine,
           first(c.value_coded ORDER BY c.obs_id) FILTER (WHERE g.group_concept = 1944 AND c.concept_id = 11906 AND g.dose = 1) AS booster_verified
    FROM numbered g JOIN children c ON c.obs_group_id = g.group_id
    GROUP BY g.VisitID
), answers AS (
    SELECT o.encounter_id AS VisitID, first(o.value_coded ORDER BY o.obs_id) FILTER (WHERE o.concept_id = 11899) AS received,
           max(CASE WHEN o.concept_id = 10485 AND o.value_numeric IN (1, 2) THEN 1065 END) AS dosed,
           first(o.value_coded ORDER BY o.obs_id) FILTER (WHERE o.concept_id = 11911) AS booster,
           first(o.value_coded ORDER BY o.obs_id) FILTER (WHERE o.concept_id = 11908) AS result,
           bool_or(o.concept_id = 11909) AS tested,
           first(o.value_datetime ORDER BY o.obs_id) FILTER (WHERE o.concept_id = 9728) AS test_date,
           first(o.value_coded ORDER BY o.obs_id) FILTER (WHERE o.concept_id = 11912) AS unit,
           first(o.value_coded ORDER BY o.obs_id) FILTER (WHERE o.concept_id = 11916) AS oxygen
    FROM obs o WHERE o.voided = 0 GROUP BY o.encounter_id
), known AS (
    SELECT a.PatientPK, a.VisitID, a.Covid19AssessmentDate,
           last(coalesce(s.received, s.dosed) IGNORE NULLS) OVER so_far AS received,
           CASE WHEN bool_or(coalesce(d.verified = 2300, false)) OVER so_far THEN 2300
                ELSE first(d.verified IGNORE NULLS) OVER so_far END AS verified,
           CASE WHEN bool_or(coalesce(s.booster = 1065, false)) OVER so_far THEN 1065
                ELSE first(s.booster IGNORE NULLS) OVER so_far END AS booster,
           first(d.booster_vaccine IGNORE NULLS) OVER so_far AS booster_vaccine,
           first(d.booster_verified IGNORE NULLS) OVER so_far AS BoosterDoseVerified,
           last(CASE WHEN s.tested THEN {'code': s.result} END IGNORE NULLS) OVER so_far AS test,
           last(s.test_date IGNORE NULLS) OVER so_far AS COVID19TestDate,
           last(s.unit IGNORE NULLS) OVER so_far AS AdmissionUnit,
           last(s.oxygen IGNORE NULLS) OVER so_far AS SupplementalOxygenReceived
    FROM assessments a LEFT JOIN doses d ON d.VisitID = a.VisitID LEFT JOIN answers s ON s.VisitID = a.VisitID
    WINDOW so_far AS (PARTITION BY a.PatientPK ORDER BY a.Covid19AssessmentDate, a.VisitID
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT k.PatientPK, h.SiteCode, k.VisitID, k.Covid19AssessmentDate,
       CASE WHEN k.received = 1065 THEN 'Yes' WHEN k.received = 1066 THEN 'No' END AS ReceivedCOVID19Vaccine,
       CASE WHEN k.verified = 2300 THEN 'Yes' END AS VaccineVerification,
       CASE WHEN k.booster = 1065 THEN 'Yes' WHEN k.booster = 1066 THEN 'No' END AS BoosterGiven,
       CASE WHEN k.booster_vaccine = 11900 THEN 'ASTRAZENECA' WHEN k.booster_vaccine = 11901 THEN 'JOHNSON AND JOHNSON' WHEN k.booster_vaccine = 11902 THEN 'MODERNA' WHEN k.booster_vaccine = 11903 THEN 'PFIZER' WHEN k.booster_vaccine = 11904 THEN 'SPUTNIK' WHEN k.booster_vaccine = 11905 THEN 'SINOPHARM' WHEN k.booster_vaccine = 1067 THEN 'UNKNOWN' END AS BoosterVaccine,
       k.BoosterDoseVerified, k.test.code AS COVID19TestResult, k.COVID19TestDate, k.AdmissionUnit, k.SupplementalOxygenReceived
FROM known k JOIN header h ON h.PatientPK = k.PatientPK
