-- Site docket of adherence counselling for all sites.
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
           bool_or(concept_id IN (10102, 10518, 10520, 10521, 10522, 10523, 10526, 10527, 10530)) AS triggered,
           bool_or(concept_id IN (10532)) AS s4, bool_or(concept_id IN (10527, 10528, 10529, 10530, 10531)) AS s3,
           bool_or(concept_id IN (10523, 10524, 10525, 10526)) AS s2, bool_or(concept_id IN (10518, 10519, 10520, 10521, 10522)) AS s1,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 10102) AS MMAS4_1,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 10103) AS MMAS4_2,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 10104) AS MMAS4_3,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 10105) AS MMAS4_4,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 10106) AS MMSA8_1,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 10107) AS MMSA4_2,
           first(value_coded ORDER BY obs_id) FILTER (WHERE concept_id = 10108) AS MMSA4_3,
           first(value_numeric ORDER BY obs_id) FILTER (WHERE concept_id = 10109) AS MMSA4_4,
           first(value_numeric ORDER BY obs_id) FILTER (WHERE concept_id = 10111) AS MMSAScore,
           string_agg(txt, ' ## ' ORDER BY obs_id) FILTER (WHERE concept_id = 10518 AND txt IS NOT NULL) AS EACCognitiveBarrier,
           coalesce(string_agg(txt, ' ## ' ORDER BY obs_id) FILTER (WHERE concept_id = 10527 AND txt IS NOT NULL), string_agg(txt, ' ## ' ORDER BY obs_id) FILTER (WHERE concept_id = 10523 AND txt IS NOT NULL)) AS EACReviewStrategy,
           coalesce(string_agg(txt, ' ## ' ORDER BY obs_id) FILTER (WHERE concept_id = 10530 AND txt IS NOT NULL), string_agg(txt, ' ## ' ORDER BY obs_id) FILTER (WHERE concept_id = 10526 AND txt IS NOT NULL), string_agg(txt, ' ## ' ORDER BY obs_id) FILTER (WHERE concept_id = 10522 AND txt IS NOT NULL)) AS EACAdherencePlan
    FROM (SELECT *, CASE WHEN value_coded IS NOT NULL THEN CAST(value_coded AS VARCHAR)
                      WHEN value_numeric IS NOT NULL AND value_numeric = floor(value_numeric)
                          THEN CAST(CAST(value_numeric AS BIGINT) AS VARCHAR)
                      WHEN value_numeric IS NOT NULL THEN CAST(value_numeric AS VARCHAR)
                      WHEN value_datetime IS NOT NULL THEN strftime(value_datetime, '%Y-%m-%d %H:%M:%S')
                      WHEN value_text IS NOT NULL THEN value_text
                      WHEN value_drug IS NOT NULL THEN CAST(value_drug AS VARCHAR)
                      ELSE value_modifier END AS txt FROM answers) GROUP BY encounter_id
), rows AS (
    SELECT v.*, i.*,
           CASE WHEN v.encounter_type = 110 AND i.s4 THEN 4 WHEN v.encounter_type = 110 AND i.s3 THEN 3
                WHEN v.encounter_type = 110 AND i.s2 THEN 2 WHEN v.encounter_type = 110 AND i.s1 THEN 1 END AS marker
    FROM visits v JOIN items i ON i.encounter_id = v.VisitID
    WHERE v.encounter_type IN (2, 106, 110, 129) AND i.triggered
), sessions AS (
    SELECT *, last_value(marker IGNORE NULLS) OVER (PARTITION BY PatientPK ORDER BY VisitDate, VisitID
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS SessionNumber
    FROM rows
), x AS (
    SELECT v.PatientPK, v.SiteCode, v.PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, v.FacilityName,
           v.VisitID, v.VisitDate, v.SessionNumber,
           min(CASE WHEN v.SessionNumber IS NOT NULL THEN v.VisitDate END) OVER (
               PARTITION BY v.PatientPK ORDER BY v.VisitDate, v.VisitID
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS FirstSessionDate,
           v.MMAS4_1, v.MMAS4_2, v.MMAS4_3, v.MMAS4_4, v.MMSA8_1, v.MMSA4_2, v.MMSA4_3, v.MMSA4_4, v.MMSAScore,
           v.EACCognitiveBarrier, v.EACReviewStrategy, v.EACAdherencePlan, TIMESTAMP '2024-07-01 00:00:00' AS DateCreated
    FROM sessions v
), y AS (
    SELECT PatientPK,
       SiteCode,
       PatientID,
       VisitID,
       VisitDate,
       SessionNumber,
       FirstSessionDate,
       CASE WHEN CAST(MMAS4_1 AS VARCHAR) = '1' THEN 'YES' WHEN CAST(MMAS4_1 AS VARCHAR) = '0' THEN 'NO' END AS MMAS4_1,
       CASE WHEN CAST(MMAS4_2 AS VARCHAR) = '1' THEN 'YES' WHEN CAST(MMAS4_2 AS VARCHAR) = '0' THEN 'NO' END AS MMAS4_2,
       CASE WHEN CAST(MMAS4_3 AS VARCHAR) = '1' THEN 'YES' WHEN CAST(MMAS4_3 AS VARCHAR) = '0' THEN 'NO' END AS MMAS4_3,
       CASE WHEN CAST(MMAS4_4 AS VARCHAR) = '1' THEN 'YES' WHEN CAST(MMAS4_4 AS VARCHAR) = '0' THEN 'NO' END AS MMAS4_4,
       CASE WHEN CAST(MMSA8_1 AS VARCHAR) = '1' THEN 'YES' WHEN CAST(MMSA8_1 AS VARCHAR) = '0' THEN 'NO' END AS MMSA8_1,
       CASE WHEN CAST(MMSA4_2 AS VARCHAR) = '1' THEN 'YES' WHEN CAST(MMSA4_2 AS VARCHAR) = '0' THEN 'NO' END AS MMSA4_2,
       CASE WHEN CAST(MMSA4_3 AS VARCHAR) = '1' THEN 'YES' WHEN CAST(MMSA4_3 AS VARCHAR) = '0' THEN 'NO' END AS MMSA4_3,
       CASE WHEN MMSA4_4 = 0 THEN 'Never/Rarely' WHEN MMSA4_4 = 0.25 THEN 'Once in a while' WHEN MMSA4_4 = 0.5 THEN 'Sometimes' WHEN MMSA4_4 = 0.75 THEN 'Usually' WHEN MMSA4_4 = 1 THEN 'All the time' END AS MMSA4_4,
       MMSAScore,
       CASE WHEN MMSAScore BETWEEN 0 AND 0.25 THEN 'Good' WHEN MMSAScore BETWEEN 0.5 AND 2 THEN 'Inadequate' WHEN MMSAScore BETWEEN 3 AND 8 THEN 'Poor' ELSE 'Unknown' END AS MMSAScoreCategory
    FROM x
)
SELECT * FROM y
QUALIFY row_number() OVER (PARTITION BY VisitID ORDER BY PatientPK NULLS FIRST, SiteCode NULLS FIRST, PatientID NULLS FIRST, VisitID NULLS FIRST, VisitDate NULLS FIRST, SessionNumber NULLS FIRST, FirstSessionDate NULLS FIRST, MMAS4_1 NULLS FIRST, MMAS4_2 NULLS FIRST, MMAS4_3 NULLS FIRST, MMAS4_4 NULLS FIRST, MMSA8_1 NULLS FIRST, MMSA4_2 NULLS FIRST, MMSA4_3 NULLS FIRST, MMSA4_4 NULLS FIRST, MMSAScore NULLS FIRST, MMSAScoreCategory NULLS FIRST) = 1
