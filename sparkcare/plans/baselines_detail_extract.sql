-- CD4 percent around ART start, first CD4 after it and viral load at months 6 and 12 per patient.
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
), body AS (
    SELECT person_id, location_id, test_datetime, date_created,
           regexp_replace(regexp_replace(obs, '^!!', ''), '!!$', '') AS body
    FROM lab_obs WHERE obs IS NOT NULL AND obs <> ''
), entries AS (
    SELECT person_id, location_id, test_datetime, date_created, i AS position, string_split(body, '!! ## !!')[i] AS entry
    FROM body, range(1, len(string_split(body, '!! ## !!')) + 1) t(i)
), labs AS (
    SELECT person_id, location_id, test_datetime, CAST(position AS INTEGER) AS position,
           TRY_CAST(substr(entry, 1, strpos(entry, '=') - 1) AS INTEGER) AS concept_id,
           substr(entry, strpos(entry, '=') + 1) AS value,
           TRY_CAST(substr(entry, strpos(entry, '=') + 1) AS DOUBLE) AS value_number,
           date_created
    FROM entries
    WHERE strpos(entry, '=') > 0 AND TRY_CAST(substr(entry, 1, strpos(entry, '=') - 1) AS INTEGER) IS NOT NULL
), anchors AS (
    SELECT person_id, arg_max(anchor, row(encounter_datetime, encounter_id, anchor)) AS anchor
    FROM (SELECT person_id, encounter_datetime, encounter_id,
                 coalesce(CASE WHEN CAST(arv_first_regimen_start_date AS DATE) <> DATE '1900-01-01'
                               THEN CAST(arv_first_regimen_start_date AS DATE) END,
                          CASE WHEN CAST(enrollment_date AS DATE) <> DATE '1900-01-01'
                               THEN CAST(enrollment_date AS DATE) END) AS anchor
          FROM hiv_summary)
    WHERE anchor IS NOT NULL GROUP BY person_id
), anchored AS (
    SELECT h.PatientPK, h.SiteCode, h.PatientID, h.FacilityName, a.anchor
    FROM header h JOIN anchors a ON a.person_id = h.PatientPK
), readings AS (
    SELECT person_id, 'cd4' AS measure, test_datetime AS ts, round(value_number) AS value FROM labs WHERE concept_id = 5497 AND value_number IS NOT NULL
    UNION ALL SELECT person_id, 'cd4p' AS measure, test_datetime AS ts, value_number AS value FROM labs WHERE concept_id = 730 AND value_number IS NOT NULL
    UNION ALL SELECT person_id, 'vl' AS measure, test_datetime AS ts, round(value_number) AS value FROM labs WHERE concept_id = 856 AND value_number IS NOT NULL
), picked AS (
    SELECT a.PatientPK,
           arg_max(r.value, row(r.ts, -r.value)) FILTER (WHERE measure = 'cd4p' AND CAST(r.ts AS DATE) < a.anchor) AS pb_v,
           arg_max(r.ts, row(r.ts, -r.value)) FILTER (WHERE measure = 'cd4p' AND CAST(r.ts AS DATE) < a.anchor) AS pb_t,
           arg_min(r.value, row(r.ts, r.value)) FILTER (WHERE measure = 'cd4' AND CAST(r.ts AS DATE) > a.anchor) AS f_v,
           arg_min(r.ts, row(r.ts, r.value)) FILTER (WHERE measure = 'cd4' AND CAST(r.ts AS DATE) > a.anchor) AS f_t,
           arg_min(r.value, row(r.ts, r.value)) FILTER (WHERE measure = 'cd4p' AND CAST(r.ts AS DATE) > a.anchor) AS pf_v,
           arg_min(r.ts, row(r.ts, r.value)) FILTER (WHERE measure = 'cd4p' AND CAST(r.ts AS DATE) > a.anchor) AS pf_t,
           arg_max(r.value, row(r.ts, -r.value)) FILTER (WHERE measure = 'cd4p' AND CAST(r.ts AS DATE) > a.anchor) AS pl_v,
           arg_max(r.ts, row(r.ts, -r.value)) FILTER (WHERE measure = 'cd4p' AND CAST(r.ts AS DATE) > a.anchor) AS pl_t,
           arg_min(r.value, row(abs(epoch_us(r.ts) - epoch_us(CAST(a.anchor + INTERVAL 6 MONTH AS TIMESTAMP))), r.ts, r.value)) FILTER (WHERE measure = 'vl' AND CAST(r.ts AS DATE) > a.anchor) AS v6_v,
           arg_min(r.ts, row(abs(epoch_us(r.ts) - epoch_us(CAST(a.anchor + INTERVAL 6 MONTH AS TIMESTAMP))), r.ts, r.value)) FILTER (WHERE measure = 'vl' AND CAST(r.ts AS DATE) > a.anchor) AS v6_t,
           arg_min(r.value, row(abs(epoch_us(r.ts) - epoch_us(CAST(a.anchor + INTERVAL 12 MONTH AS TIMESTAMP))), r.ts, r.value)) FILTER (WHERE measure = 'vl' AND CAST(r.ts AS DATE) > a.anchor) AS v12_v,
           arg_min(r.ts, row(abs(epoch_us(r.ts) - epoch_us(CAST(a.anchor + INTERVAL 12 MONTH AS TIMESTAMP))), r.ts, r.value)) FILTER (WHERE measure = 'vl' AND CAST(r.ts AS DATE) > a.anchor) AS v12_t
    FROM anchored a JOIN readings r ON r.person_id = a.PatientPK
    GROUP BY a.PatientPK
)
SELECT a.PatientPK, a.SiteCode, a.PatientID, a.FacilityName,
       p.pb_v AS CD4BeforeARTStartPercent, p.pb_t AS CD4BeforeARTStartPercent_Date,
       CAST(p.f_v AS INTEGER) AS FirstCD4AfterARTStart, p.f_t AS FirstCD4AfterARTStart_Date,
       p.pf_v AS FirtsCD4AfterARTStartPercent, p.pf_t AS FirtsCD4AfterARTStartPercent_date,
       p.pl_v AS LastCD4AfterARTStartPercent, p.pl_t AS LastCD4AfterARTStartPercent_Date,
       CAST(p.v6_v AS INTEGER) AS m6VL, p.v6_t AS m6VLDate, CAST(p.v12_v AS INTEGER) AS m12VL, p.v12_t AS m12VLDate
FROM anchored a LEFT JOIN picked p ON p.PatientPK = a.PatientPK
