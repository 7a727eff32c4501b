-- Site docket of orphans and vulnerable children programme visits for all sites.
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
), enrol AS (
    SELECT patient_id, min(date_enrolled) AS OVCEnrollmentDate FROM patient_program
    WHERE program_id = 2 AND voided = 0 AND (location_id IS NULL OR location_id <> 195)
    GROUP BY patient_id HAVING min(date_enrolled) IS NOT NULL
), exits AS (
    SELECT patient_id, max(encounter_datetime) AS last_exit FROM encounter
    WHERE voided = 0 AND encounter_type = 220 GROUP BY patient_id
), reasons AS (
    SELECT encounter_id,
           CASE WHEN bool_or(concept_id = 1596 AND value_coded = 8204) THEN 'Graduated' WHEN bool_or(concept_id = 1596 AND value_coded = 11292) THEN 'Attrition'
                WHEN bool_or(concept_id = 1596 AND value_coded = 10119) THEN 'Transfer out' WHEN bool_or(concept_id = 1596 AND value_coded = 8640) THEN 'Wrong enrollment' END AS reason
    FROM obs WHERE voided = 0 AND concept_id = 1596 AND encounter_id IS NOT NULL GROUP BY encounter_id
), x AS (
    SELECT h.PatientPK, s.SiteCode, h.PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, s.FacilityName,
           e.encounter_id AS VisitID, e.encounter_datetime AS VisitDate, n.OVCEnrollmentDate,
           CAST(NULL AS VARCHAR) AS RelationshipToClient, CAST(NULL AS VARCHAR) AS EnrolleInCPIMS,
           CAST(NULL AS VARCHAR) AS CPIMSUniqueIdentifier, CAST(NULL AS VARCHAR) AS PartnerOfferingOVCServices,
           CASE WHEN e.encounter_type = 220 THEN r.reason END AS OVCExitReason,
           CASE WHEN e.encounter_type = 220 THEN e.encounter_datetime END AS ExitDate,
           TIMESTAMP '2024-07-01 00:00:00' AS DateCreated
    FROM encounter e
    JOIN enrol n ON n.patient_id = e.patient_id
    LEFT JOIN exits x ON x.patient_id = e.patient_id
    JOIN header h ON h.PatientPK = e.patient_id
    JOIN sites s ON s.location_id = e.location_id
    LEFT JOIN reasons r ON r.encounter_id = e.encounter_id
    WHERE e.voided = 0 AND e.encounter_datetime >= n.OVCEnrollmentDate
      AND (x.last_exit IS NULL OR x.last_exit >= e.encounter_datetime)
), y AS (
    SELECT PatientPK AS patientPK,
       SiteCode AS siteCode,
       PatientID AS patientID,
       FacilityName AS facilityName,
       VisitID AS visitID,
       VisitDate AS visitDate,
       OVCEnrollmentDate AS ovcEnrollmentDate,
       RelationshipToClient AS relationshipToClient,
       EnrolleInCPIMS AS enrolledinCPIMS,
       CPIMSUniqueIdentifier AS cpimsUniqueIdentifier,
       PartnerOfferingOVCServices AS partnerOfferingOVCServices,
       OVCExitReason AS ovcExitReason,
       ExitDate AS exitDate
    FROM x
)
SELECT * FROM y
QUALIFY row_number() OVER (PARTITION BY visitID ORDER BY patientPK NULLS FIRST, siteCode NULLS FIRST, patientID NULLS FIRST, facilityName NULLS FIRST, visitID NULLS FIRST, visitDate NULLS FIRST, ovcEnrollmentDate NULLS FIRST, relationshipToClient NULLS FIRST, enrolledinCPIMS NULLS FIRST, cpimsUniqueIdentifier NULLS FIRST, partnerOfferingOVCServices NULLS FIRST, ovcExitReason NULLS FIRST, exitDate NULLS FIRST) = 1
