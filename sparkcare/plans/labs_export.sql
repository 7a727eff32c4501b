-- Site docket of lab results, one per visit, for all sites.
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
), x AS (
    SELECT h.PatientPK, h.SiteCode, h.PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, h.FacilityName,
           o.obs_id, coalesce(o.encounter_id, o.obs_id) AS VisitID, o.obs_datetime AS OrderedbyDate,
           o.obs_datetime AS ReportedbyDate,
           CASE o.concept_id WHEN 856 THEN 'VL' WHEN 730 THEN 'CD4 %' WHEN 5497 THEN 'CD4 Count' END AS TestName,
           CAST(round(o.value_numeric) AS INTEGER) AS TestResult, CAST(NULL AS VARCHAR) AS LabReason,
           CAST(CAST(o.obs_datetime AS DATE) AS TIMESTAMP) AS DateSampleTaken,
           TIMESTAMP '2024-07-01 00:00:00' AS DateCreated
    FROM obs o JOIN header h ON h.PatientPK = o.person_id
    WHERE o.voided = 0 AND o.concept_id IN (856, 730, 5497)
), y AS (
    SELECT PatientPK,
       SiteCode,
       coalesce(PatientID, CAST(PatientPK AS VARCHAR)) AS PatientID,
       FacilityName,
       VisitID,
       OrderedbyDate,
       ReportedbyDate,
       TestName,
       TestResult,
       LabReason AS Reason,
       DateSampleTaken
    FROM x
    QUALIFY row_number() OVER (PARTITION BY VisitID ORDER BY obs_id DESC NULLS LAST) = 1
)
SELECT * FROM y
