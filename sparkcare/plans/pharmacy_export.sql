-- Site docket of dispensing records from 1997 on for all sites.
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
), drug_names AS (
    SELECT concept_id, min(name) AS name FROM concepts WHERE locale_preferred = 1 AND voided = 0 GROUP BY concept_id
), reg_codes AS (
    SELECT DISTINCT cur_arv_meds AS codes FROM hiv_summary WHERE cur_arv_meds IS NOT NULL
), reg_items AS (
    SELECT codes, i AS pos, trim(string_split(codes, '##')[i]) AS item
    FROM reg_codes, range(1, len(string_split(codes, '##')) + 1) t(i)
), regimen AS (
    SELECT c.codes, coalesce(string_agg(coalesce(d.name, it.item), ' + ' ORDER BY it.pos)
                             FILTER (WHERE it.item <> ''), '') AS names
    FROM reg_codes c LEFT JOIN reg_items it ON it.codes = c.codes
    LEFT JOIN drug_names d ON d.concept_id = TRY_CAST(it.item AS INTEGER)
    GROUP BY c.codes
), dispensed AS (
    SELECT h.PatientPK, s.SiteCode, h.PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, s.FacilityName,
           r.encounter_id AS VisitID, g.names AS Drug, 'Government' AS Provider, r.encounter_datetime AS DispenseDate,
           CAST(datediff('day', CAST(r.encounter_datetime AS DATE), CAST(r.rtc_date AS DATE)) AS INTEGER) AS Duration,
           r.rtc_date AS ExpectedReturn, 'HIV Treatment' AS TreatmentType, CAST(NULL AS VARCHAR) AS RegimenLine,
           TIMESTAMP '2024-07-01 00:00:00' AS DateCreated, r.date_created
    FROM hiv_summary r
    JOIN header h ON h.PatientPK = r.person_id
    JOIN sites s ON s.location_id = r.location_id
    LEFT JOIN regimen g ON g.codes = r.cur_arv_meds
    WHERE r.cur_arv_meds IS NOT NULL
), chosen AS (
    SELECT * EXCLUDE (date_created) FROM dispensed
    QUALIFY row_number() OVER (PARTITION BY VisitID ORDER BY date_created DESC NULLS LAST, PatientPK NULLS FIRST,
        SiteCode NULLS FIRST, PatientID NULLS FIRST, FacilityName NULLS FIRST, Drug NULLS FIRST,
        DispenseDate NULLS FIRST, Duration NULLS FIRST, ExpectedReturn NULLS FIRST) = 1
), y AS (
    SELECT PatientPK,
       SiteCode,
       coalesce(PatientID, CAST(PatientPK AS VARCHAR)) AS PatientID,
       FacilityName,
       VisitID,
       Drug,
       Provider,
       DispenseDate,
       Duration,
       coalesce(ExpectedReturn, DispenseDate + INTERVAL 21 DAY) AS ExpectedReturn,
       TreatmentType,
       RegimenLine
    FROM chosen
    WHERE CAST(DispenseDate AS DATE) >= DATE '1997-01-01'
)
SELECT * FROM y
QUALIFY row_number() OVER (PARTITION BY VisitID ORDER BY PatientPK NULLS FIRST, SiteCode NULLS FIRST, PatientID NULLS FIRST, FacilityName NULLS FIRST, VisitID NULLS FIRST, Drug NULLS FIRST, Provider NULLS FIRST, DispenseDate NULLS FIRST, Duration NULLS FIRST, ExpectedReturn NULLS FIRST, TreatmentType NULLS FIRST, RegimenLine NULLS FIRST) = 1
