-- HIV outcome of each exposed infant, with the mother's treatment and viral load before the birth.
WITH known AS (
    SELECT person_id AS InfantPK,
           arg_max(hiv_dna_pcr_1, (encounter_datetime, encounter_id, hiv_dna_pcr_1)) FILTER (WHERE hiv_dna_pcr_1 IS NOT NULL) AS r1,
           arg_max(hiv_dna_pcr_2, (encounter_datetime, encounter_id, hiv_dna_pcr_2)) FILTER (WHERE hiv_dna_pcr_2 IS NOT NULL) AS r2,
           arg_max(hiv_dna_pcr_3, (encounter_datetime, encounter_id, hiv_dna_pcr_3)) FILTER (WHERE hiv_dna_pcr_3 IS NOT NULL) AS r3,
           arg_max(hiv_dna_pcr_4, (encounter_datetime, encounter_id, hiv_dna_pcr_4)) FILTER (WHERE hiv_dna_pcr_4 IS NOT NULL) AS r4,
           arg_max(hiv_dna_pcr_1_date, (encounter_datetime, encounter_id, hiv_dna_pcr_1_date)) FILTER (WHERE hiv_dna_pcr_1_date IS NOT NULL) AS d1,
           arg_max(hiv_dna_pcr_2_date, (encounter_datetime, encounter_id, hiv_dna_pcr_2_date)) FILTER (WHERE hiv_dna_pcr_2_date IS NOT NULL) AS d2,
           arg_max(hiv_dna_pcr_3_date, (encounter_datetime, encounter_id, hiv_dna_pcr_3_date)) FILTER (WHERE hiv_dna_pcr_3_date IS NOT NULL) AS d3,
           arg_max(hiv_dna_pcr_4_date, (encounter_datetime, encounter_id, hiv_dna_pcr_4_date)) FILTER (WHERE hiv_dna_pcr_4_date IS NOT NULL) AS d4,
           arg_max(mother_person_id, (encounter_datetime, encounter_id, mother_person_id)) FILTER (WHERE mother_person_id IS NOT NULL) AS MotherPK
    FROM hei_summary GROUP BY person_id
), infants AS (
    SELECT k.*, p.birthdate AS BirthDate
    FROM known k LEFT JOIN person p ON p.person_id = k.InfantPK AND p.voided = 0 AND p.birthdate <> DATE '1900-01-01'
), before AS (
    SELECT i.InfantPK, h.* FROM infants i JOIN hiv_summary h ON h.person_id = i.MotherPK AND CAST(h.encounter_datetime AS DATE) < i.BirthDate
), mothers AS (
    SELECT b.InfantPK, max(CASE WHEN b.cur_arv_meds IS NULL THEN 0 ELSE 1 END) AS on_art
    FROM before b WHERE b.encounter_datetime = (SELECT max(x.encounter_datetime) FROM before x WHERE x.InfantPK = b.InfantPK)
    GROUP BY b.InfantPK
), loads AS (
    SELECT InfantPK, arg_max(vl_1, (encounter_datetime, encounter_id, vl_1)) FILTER (WHERE vl_1 IS NOT NULL) AS vl FROM before GROUP BY InfantPK
)
SELECT i.InfantPK, i.BirthDate, CAST(datediff('day', i.BirthDate, CAST(least(d1, d2, d3, d4) AS DATE)) AS INTEGER) AS FirstTestAgeDays,
       CASE WHEN r4 = 703 THEN 'positive' WHEN r4 = 664 THEN 'negative'
            WHEN r1 = 703 OR r2 = 703 OR r3 = 703 THEN 'positive' WHEN r1 = 664 OR r2 = 664 OR r3 = 664 THEN 'negative' ELSE 'unknown' END AS Outcome,
       i.MotherPK, m.on_art AS MotherOnART, l.vl AS MotherVL
FROM infants i LEFT JOIN mothers m ON m.InfantPK = i.InfantPK LEFT JOIN loads l ON l.InfantPK = i.InfantPK
