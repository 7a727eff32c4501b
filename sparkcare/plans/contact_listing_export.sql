-- Site docket of listed contacts, one per visit, for all sites.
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
    SELECT o.*, n.name AS answer_name FROM obs o
    JOIN encounter e ON e.encounter_id = o.encounter_id
    LEFT JOIN (SELECT concept_id, min(name) AS name FROM concepts WHERE locale_preferred = 1 AND voided = 0
               GROUP BY concept_id) n ON n.concept_id = o.value_coded
    WHERE o.voided = 0 AND e.voided = 0
), visits AS (
    SELECT h.PatientPK, s.SiteCode, h.PatientID, s.FacilityName, e.encounter_id AS VisitID,
           e.encounter_datetime AS VisitDate, e.encounter_type
    FROM encounter e JOIN header h ON h.PatientPK = e.patient_id JOIN sites s ON s.location_id = e.location_id
    WHERE e.voided = 0
), groups AS (
    SELECT encounter_id, obs_group_id,
           first(CASE WHEN value_coded IS NOT NULL THEN CAST(value_coded AS VARCHAR)
                      WHEN value_numeric IS NOT NULL AND value_numeric = floor(value_numeric)
                          THEN CAST(CAST(value_numeric AS BIGINT) AS VARCHAR)
                      WHEN value_numeric IS NOT NULL THEN CAST(value_numeric AS VARCHAR)
                      WHEN value_datetime IS NOT NULL THEN strftime(value_datetime, '%Y-%m-%d %H:%M:%S')
                      WHEN value_text IS NOT NULL THEN value_text
                      WHEN value_drug IS NOT NULL THEN CAST(value_drug AS VARCHAR)
                      ELSE value_modifier END ORDER BY obs_id) FILTER (WHERE concept_id = 9775) AS PartnerPersonID,
           CAST(round(first(value_numeric ORDER BY obs_id) FILTER (WHERE concept_id = 11729)) AS INTEGER) AS ContactAge,
           CASE WHEN bool_or(concept_id = 10981 AND value_coded = 6226) THEN 1 WHEN bool_or(concept_id = 10981 AND value_coded = 6227) THEN 2 END AS ContactSex,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 1054) AS ContactMaritalStatus,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 1675) AS RelationshipWithPatient,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 11740) AS ScreenedForIpv,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 11739) AS IpvScreening,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 11739) AS IpvScreeningOutcome,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 11674) AS CurrentlyLivingWithIndexClient,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 7001) AS KnowledgeOfHivStatus,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 11735) AS PnsApproach
    FROM answers WHERE obs_group_id IS NOT NULL GROUP BY encounter_id, obs_group_id
), x AS (
    SELECT v.PatientPK, v.SiteCode, v.PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, v.FacilityName, v.VisitID, v.VisitDate, g.obs_group_id, g.PartnerPersonID, g.ContactAge, g.ContactSex, g.ContactMaritalStatus,
           g.RelationshipWithPatient, g.ScreenedForIpv, g.IpvScreening, g.IpvScreeningOutcome,
           g.CurrentlyLivingWithIndexClient, g.KnowledgeOfHivStatus, g.PnsApproach,
           TIMESTAMP '2024-07-01 00:00:00' AS DateCreated
    FROM visits v JOIN groups g ON g.encounter_id = v.VisitID
    WHERE v.encounter_type = 243
), y AS (
    SELECT PatientPK,
       SiteCode,
       PatientID,
       VisitID,
       VisitDate,
       coalesce(PartnerPersonID, '') AS PartnerPersonID,
       ContactAge,
       CASE WHEN ContactSex = 1 THEN 'Male' WHEN ContactSex = 2 THEN 'Female' END AS ContactSex,
       CASE WHEN ContactMaritalStatus = 5555 THEN 'Married monogamous' WHEN ContactMaritalStatus = 6290 THEN 'Married polygamous' WHEN ContactMaritalStatus = 1058 THEN 'Divorced' WHEN ContactMaritalStatus = 1059 THEN 'Widowed' WHEN ContactMaritalStatus = 1057 THEN 'Single' WHEN ContactMaritalStatus = 1175 THEN 'N/A (Child)' END AS ContactMaritalStatus,
       CASE WHEN RelationshipWithPatient = 970 THEN 'Mother' WHEN RelationshipWithPatient = 971 THEN 'Father' WHEN RelationshipWithPatient = 972 THEN 'Sibling' WHEN RelationshipWithPatient = 1565 THEN 'Child' WHEN RelationshipWithPatient = 1669 THEN 'Sexual partner-spouse' WHEN RelationshipWithPatient = 1670 THEN 'Sexual partner-other' WHEN RelationshipWithPatient = 7246 THEN 'Co-wife' WHEN RelationshipWithPatient = 105 THEN 'Injectable drug user' END AS RelationshipWithPatient,
       CASE WHEN IpvScreeningOutcome = 9303 THEN 'Sexual' WHEN IpvScreeningOutcome = 1789 THEN 'Physical' WHEN IpvScreeningOutcome = 7020 THEN 'Emotional' WHEN IpvScreeningOutcome = 1107 THEN 'No IPV' WHEN IpvScreeningOutcome = 1175 THEN 'N/A (Child)' END AS IpvScreeningOutcome,
       CASE WHEN PnsApproach = 11734 THEN 'Dual referral' WHEN PnsApproach = 11733 THEN 'Provider referral' WHEN PnsApproach = 9025 THEN 'Contract referral' WHEN PnsApproach = 10648 THEN 'Passive referral' END AS PnsApproach
    FROM x
    QUALIFY row_number() OVER (PARTITION BY VisitID ORDER BY obs_group_id DESC NULLS LAST) = 1
)
SELECT * FROM y
