-- Allergies, examination findings and chronic illnesses per initial or clinical-review encounter.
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
), items AS (
    SELECT encounter_id,
           string_agg(DISTINCT answer_name, ' | ' ORDER BY answer_name)
               FILTER (WHERE concept_id = 6042 AND obs_group_id IS NOT NULL AND answer_name IS NOT NULL)
               AS ChronicIllness,
           CASE WHEN bool_or(concept_id = 6011 AND value_coded = 1065) OR bool_or(concept_id = 6012 AND value_coded = 1065) THEN 1
                WHEN bool_or(concept_id = 6011 AND value_coded = 1066) OR bool_or(concept_id = 6012 AND value_coded = 1066) THEN 0 END AS knownAllergies,
           CASE WHEN bool_or(concept_id = 6011 AND value_coded = 1065) AND bool_or(concept_id = 6012 AND value_coded = 1065) THEN 'Penicillin | Sulfa'
                WHEN bool_or(concept_id = 6011 AND value_coded = 1065) THEN 'Penicillin' WHEN bool_or(concept_id = 6012 AND value_coded = 1065) THEN 'Sulfa' END
               AS AllergyCausativeAgent,
           string_agg(DISTINCT answer_name, ' | ' ORDER BY answer_name) FILTER (WHERE concept_id = 2085 AND answer_name IS NOT NULL) AS AllergicReaction,
           string_agg(DISTINCT answer_name, ' | ' ORDER BY answer_name) FILTER (WHERE concept_id = 1120 AND answer_name IS NOT NULL) AS Skin,
           string_agg(DISTINCT answer_name, ' | ' ORDER BY answer_name) FILTER (WHERE concept_id = 1122 AND answer_name IS NOT NULL) AS ENT,
           first(answer_name ORDER BY obs_id) FILTER (WHERE concept_id = 1123) AS Chest,
           string_agg(DISTINCT answer_name, ' | ' ORDER BY answer_name) FILTER (WHERE concept_id = 1124 AND answer_name IS NOT NULL) AS CVS,
           string_agg(DISTINCT answer_name, ' | ' ORDER BY answer_name) FILTER (WHERE concept_id = 1125 AND answer_name IS NOT NULL) AS Abdomen,
           string_agg(DISTINCT answer_name, ' | ' ORDER BY answer_name) FILTER (WHERE concept_id = 1129 AND answer_name IS NOT NULL) AS CNS,
           first(answer_name ORDER BY obs_id) FILTER (WHERE concept_id = 1126) AS Genitourinary
    FROM answers GROUP BY encounter_id
)
SELECT v.PatientPK, v.SiteCode, v.PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, v.FacilityName, v.VisitID, v.VisitDate, i.ChronicIllness, i.knownAllergies, i.AllergyCausativeAgent, i.AllergicReaction, i.Skin,
       i.ENT, i.Chest, i.CVS, i.Abdomen, i.CNS, i.Genitourinary, TIMESTAMP '2024-07-01 00:00:00' AS DateCreated
FROM visits v JOIN items i ON i.encounter_id = v.VisitID
WHERE v.encounter_type IN (1, 106)
  AND coalesce(CAST(i.knownAllergies AS VARCHAR), i.ChronicIllness, i.AllergyCausativeAgent, i.AllergicReaction,
               i.Skin, i.ENT, i.Chest, i.CVS, i.Abdomen, i.CNS, i.Genitourinary) IS NOT NULL
