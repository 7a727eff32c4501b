-- Site docket of adverse events for all sites.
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
    SELECT person_id AS PatientPK, location_id AS _loc, cur_arv_line, cur_arv_line_strict,
       enrollment_date, arv_first_regimen_start_date AS _first_start, arv_first_regimen, cur_arv_meds,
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
), names AS (
    SELECT person_id, given_name, family_name FROM (
        SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY person_name_id) AS rn
        FROM person_name WHERE voided = 0
    ) WHERE rn = 1
), parts AS (
    SELECT p.person_id, p.gender, p.birthdate, n.given_name, n.family_name,
           regexp_replace(upper(n.given_name), '[^A-Z]', '', 'g') AS gl,
           regexp_replace(upper(n.family_name), '[^A-Z]', '', 'g') AS fl
    FROM person p LEFT JOIN names n ON n.person_id = p.person_id
    WHERE p.voided = 0
), digits AS (
    SELECT *,
           translate(gl, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202') AS gd,
           translate(fl, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', '01230120022455012623010202') AS fd
    FROM parts
), nozeros AS (
    SELECT *,
           substr(gd, 1, 1) || replace(substr(gd, 2), '0', '') AS gz,
           substr(fd, 1, 1) || replace(substr(fd, 2), '0', '') AS fz
    FROM digits
), collapsed AS (
    SELECT *,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(gz, '0+', '0', 'g'), '1+', '1', 'g'), '2+', '2', 'g'), '3+', '3', 'g'), '4+', '4', 'g'), '5+', '5', 'g'), '6+', '6', 'g') AS gc,
           regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(fz, '0+', '0', 'g'), '1+', '1', 'g'), '2+', '2', 'g'), '3+', '3', 'g'), '4+', '4', 'g'), '5+', '5', 'g'), '6+', '6', 'g') AS fc
    FROM nozeros
), coded AS (
    SELECT *,
           CASE WHEN gl = '' THEN '' ELSE rpad(substr(gl, 1, 1) || substr(gc, 2),
                CAST(greatest(4, length(substr(gl, 1, 1) || substr(gc, 2))) AS INTEGER), '0') END AS gs,
           CASE WHEN fl = '' THEN '' ELSE rpad(substr(fl, 1, 1) || substr(fc, 2),
                CAST(greatest(4, length(substr(fl, 1, 1) || substr(fc, 2))) AS INTEGER), '0') END AS fs
    FROM collapsed
), pkv AS (
    SELECT person_id, gender || given_name || gs || fs || strftime(birthdate, '%Y') AS Pkv FROM coded),
reg_codes AS (
    SELECT DISTINCT codes FROM (
        SELECT unnest([arv_first_regimen, cur_arv_meds]) AS codes FROM hiv_summary
    ) WHERE codes IS NOT NULL
), items AS (
    SELECT codes, i AS pos, trim(string_split(codes, '##')[i]) AS item
    FROM reg_codes, range(1, len(string_split(codes, '##')) + 1) t(i)
), drug_names AS (
    SELECT concept_id, min(name) AS name FROM concepts
    WHERE locale_preferred = 1 AND voided = 0 GROUP BY concept_id
), named AS (
    SELECT items.codes, items.pos, coalesce(drug_names.name, items.item) AS name
    FROM items LEFT JOIN drug_names ON drug_names.concept_id = TRY_CAST(items.item AS INTEGER)
    WHERE items.item <> ''
),
regimen AS (
    SELECT c.codes, coalesce(string_agg(n.name, ' + ' ORDER BY n.pos), '') AS names
    FROM reg_codes c LEFT JOIN named n ON n.codes = c.codes GROUP BY c.codes
), clinic AS (
    SELECT patient_id AS person_id, replace(min(identifier), '-', '') AS PatientID
    FROM patient_identifier WHERE voided = 0 AND identifier_type = 28 GROUP BY patient_id
), occupation AS (
    SELECT person_id, min(value) AS code FROM person_attribute
    WHERE voided = 0 AND person_attribute_type_id = 42 GROUP BY person_id
), concept_name AS (
    SELECT concept_id, min(name) AS name FROM concepts WHERE locale_preferred = 1 AND voided = 0 GROUP BY concept_id
), joined AS (
    SELECT s.*, k.Pkv, c.PatientID, p.gender AS Gender, CAST(p.birthdate AS TIMESTAMP) AS DOB, loc.state_province AS Region,
           cn.name AS Occupation, r1.names AS first_names, r2.names AS cur_names
    FROM status s
    LEFT JOIN pkv k ON k.person_id = s.PatientPK
    LEFT JOIN clinic c ON c.person_id = s.PatientPK
    LEFT JOIN person p ON p.person_id = s.PatientPK AND p.voided = 0
    LEFT JOIN locations loc ON loc.location_id = s._loc
    LEFT JOIN occupation o ON o.person_id = s.PatientPK
    LEFT JOIN concept_name cn ON cn.concept_id = TRY_CAST(o.code AS INTEGER) AND TRY_CAST(o.code AS INTEGER) <> 5622
    LEFT JOIN regimen r1 ON r1.codes = s.arv_first_regimen
    LEFT JOIN regimen r2 ON r2.codes = s.cur_arv_meds
), repaired AS (
    SELECT *,
           CASE WHEN enrollment_date IS NULL OR DOB IS NULL OR enrollment_date < TIMESTAMP '1900-01-01' THEN NULL
                WHEN CAST(enrollment_date AS DATE) = DATE '1900-01-01' AND DOB <= TIMESTAMP '1997-01-01'
                    THEN TIMESTAMP '1997-01-01'
                WHEN CAST(enrollment_date AS DATE) = DATE '1900-01-01' OR DOB > enrollment_date
                    THEN DOB + INTERVAL 30 DAY
                ELSE enrollment_date END AS reg
    FROM joined
), pe AS (
    SELECT Pkv, PatientPK, SiteCode, PatientID, 'EMR' AS Emr, 'HIV Care Reporting' AS Project, FacilityName,
           SiteCode AS FacilityID, Gender, DOB, reg AS RegistrationDate, reg AS RegistrationAtCCC,
           reg AS DateConfirmedHIVPositive, Region, CAST(CAST(LastVisit AS DATE) AS TIMESTAMP) AS LastVisit, StatusAtCCC,
           CAST(coalesce(_first_start, enrollment_date) AS DATE) AS arv_first_regimen_start_date,
           CAST(rtc_date AS DATE) AS rtc_date,
           CASE WHEN first_names IS NULL OR first_names = '' THEN 'unknown' ELSE first_names END AS arv_first_regimen,
           CAST(coalesce(_first_start, enrollment_date) AS DATE) AS arv_start_date,
           cur_names AS cur_arv_meds, cur_arv_line_strict, cur_arv_line, 'GeneralPopulation' AS PopulationType,
           Occupation, TIMESTAMP '2024-07-01 00:00:00' AS DateCreated
    FROM repaired
), x AS (
    SELECT PatientPK, PatientID, SiteCode AS FacilityID, SiteCode, 'EMR' AS EMR, 'HIV Care Reporting' AS Project,
           CAST(NULL AS VARCHAR) AS AdverseEvent, CAST(NULL AS TIMESTAMP) AS AdverseEventStartDate,
           CAST(NULL AS TIMESTAMP) AS AdverseEventEndDate, CAST(NULL AS VARCHAR) AS Severity,
           CAST(NULL AS TIMESTAMP) AS VisitDate, CAST(NULL AS VARCHAR) AS AdverseEventActionTaken,
           CAST(NULL AS VARCHAR) AS AdverseEventClinicalOutcome, CAST(NULL AS VARCHAR) AS AdverseEventIsPregnant,
           CAST(NULL AS VARCHAR) AS AdverseEventCause, CAST(NULL AS VARCHAR) AS AdverseEventRegimen,
           DateCreated
    FROM pe
), y AS (
    SELECT PatientPK,
       PatientID,
       SiteCode,
       AdverseEvent,
       AdverseEventStartDate,
       AdverseEventEndDate,
       Severity,
       VisitDate,
       AdverseEventActionTaken,
       AdverseEventClinicalOutcome,
       AdverseEventIsPregnant,
       AdverseEventCause,
       AdverseEventRegimen
    FROM x
)
SELECT * FROM y
