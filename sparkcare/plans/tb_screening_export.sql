-- Site docket of TB screening for all sites.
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
), rows AS (
    SELECT hs.*, h.PatientID, s.SiteCode, s.FacilityName
    FROM (SELECT DISTINCT * FROM hiv_summary WHERE is_clinical_encounter = 1) hs
    JOIN header h ON h.PatientPK = hs.person_id JOIN sites s ON s.location_id = hs.location_id
), items AS (
    SELECT encounter_id,
           CASE WHEN bool_or(concept_id = 6174 AND value_coded = 6171) THEN 1 END AS Cough,
           CASE WHEN bool_or(concept_id = 6174 AND value_coded = 8065) THEN 1 END AS Fever,
           CASE WHEN bool_or(concept_id = 6174 AND value_coded = 832) THEN 1 END AS NoticeableWeightLoss,
           CASE WHEN bool_or(concept_id = 6174 AND value_coded = 8061) THEN 1 END AS NightSweats,
           first(answer_name ORDER BY obs_id) FILTER (WHERE concept_id = 12) AS ChestXrayResults,
           first(answer_name ORDER BY obs_id) FILTER (WHERE concept_id = 307) AS SputumSmearResults,
           first(CASE WHEN value_coded = 703 THEN 'POSITIVE' WHEN value_coded = 1304 THEN 'POOR SAMPLE QUALITY'
                      ELSE answer_name END ORDER BY obs_id) FILTER (WHERE concept_id = 8070) AS GeneExpertResults,
           CASE WHEN bool_or(concept_id = 9742 AND value_coded = 1065) THEN 1 ELSE 0 END AS EvaluatedForIPT,
           CASE WHEN bool_or(concept_id = 8292 AND value_coded = 1107) THEN 'No Signs' WHEN bool_or(concept_id = 8292 AND value_coded = 6176) THEN 'On TB treatment'
                WHEN bool_or(concept_id = 8292 AND value_coded = 6971) THEN 'Suspect' WHEN bool_or(concept_id = 8292 AND value_coded = 6137) THEN 'Confirmed'
                WHEN bool_or(concept_id = 8292 AND value_coded = 1118) THEN 'Not assessed' END AS TBScreening
    FROM answers WHERE encounter_id IS NOT NULL GROUP BY encounter_id
), x AS (
    SELECT r.person_id AS PatientPK, md5(CAST(r.person_id AS VARCHAR)) AS PatientPKHash, r.SiteCode, r.PatientID,
           md5(r.PatientID) AS PatientIDHash, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, r.FacilityName,
           r.encounter_id AS VisitID, r.encounter_datetime AS VisitDate, r.on_tb_tx AS OnTBDrugs, r.on_ipt AS OnIPT,
           max(r.on_ipt) OVER (PARTITION BY r.person_id ORDER BY r.encounter_datetime, r.encounter_id, r.date_created
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS EverOnIPT,
           i.Cough, i.Fever, i.NoticeableWeightLoss, i.NightSweats, i.ChestXrayResults, i.SputumSmearResults,
           i.GeneExpertResults, coalesce(i.EvaluatedForIPT, 0) AS EvaluatedForIPT, i.TBScreening,
           r.encounter_datetime AS DateCreated
    FROM rows r LEFT JOIN items i ON i.encounter_id = r.encounter_id
), y AS (
    SELECT PatientPK AS patientPK,
       SiteCode AS siteCode,
       PatientID AS patientID,
       FacilityName AS facilityName,
       VisitID AS visitID,
       VisitDate AS visitDate,
       CASE WHEN CAST(OnTBDrugs AS VARCHAR) = '1' THEN 'YES' WHEN CAST(OnTBDrugs AS VARCHAR) = '0' THEN 'NO' END AS onTBDrugs,
       CASE WHEN CAST(OnIPT AS VARCHAR) = '1' THEN 'YES' WHEN CAST(OnIPT AS VARCHAR) = '0' THEN 'NO' END AS onIPT,
       CASE WHEN CAST(EverOnIPT AS VARCHAR) = '1' THEN 'YES' WHEN CAST(EverOnIPT AS VARCHAR) = '0' THEN 'NO' END AS everOnIPT,
       CASE WHEN CAST(Cough AS VARCHAR) = '1' THEN 'YES' WHEN CAST(Cough AS VARCHAR) = '0' THEN 'NO' END AS cough,
       CASE WHEN CAST(Fever AS VARCHAR) = '1' THEN 'YES' WHEN CAST(Fever AS VARCHAR) = '0' THEN 'NO' END AS fever,
       CASE WHEN CAST(NoticeableWeightLoss AS VARCHAR) = '1' THEN 'YES' WHEN CAST(NoticeableWeightLoss AS VARCHAR) = '0' THEN 'NO' END AS noticeableWeightLoss,
       CASE WHEN CAST(NightSweats AS VARCHAR) = '1' THEN 'YES' WHEN CAST(NightSweats AS VARCHAR) = '0' THEN 'NO' END AS nightSweats,
       CASE WHEN CAST(EvaluatedForIPT AS VARCHAR) = '1' THEN 'YES' WHEN CAST(EvaluatedForIPT AS VARCHAR) = '0' THEN 'NO' END AS evaluatedForIPT,
       TBScreening AS tbScreening
    FROM x
)
SELECT * FROM y
QUALIFY row_number() OVER (PARTITION BY visitID ORDER BY patientPK NULLS FIRST, siteCode NULLS FIRST, patientID NULLS FIRST, facilityName NULLS FIRST, visitID NULLS FIRST, visitDate NULLS FIRST, onTBDrugs NULLS FIRST, onIPT NULLS FIRST, everOnIPT NULLS FIRST, cough NULLS FIRST, fever NULLS FIRST, noticeableWeightLoss NULLS FIRST, nightSweats NULLS FIRST, evaluatedForIPT NULLS FIRST, tbScreening NULLS FIRST) = 1
