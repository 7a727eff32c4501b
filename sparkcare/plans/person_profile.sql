-- One row per person with clinic number, infant and maternal ids, occupation and education names.
WITH ids AS (
    SELECT patient_id AS person_id,
           min(identifier) FILTER (WHERE identifier_type = 28) AS clinic,
           min(identifier) FILTER (WHERE identifier_type = 38) AS infant_id,
           min(identifier) FILTER (WHERE identifier_type = 8) AS maternal,
           min(identifier) FILTER (WHERE identifier_type = 3) AS universal
    FROM patient_identifier WHERE voided = 0 GROUP BY patient_id
), attrs AS (
    SELECT person_id,
           min(value) FILTER (WHERE person_attribute_type_id = 42) AS occupation_code,
           min(value) FILTER (WHERE person_attribute_type_id = 73) AS education_code
    FROM person_attribute WHERE voided = 0 GROUP BY person_id
), names AS (
    SELECT concept_id, min(name) AS name FROM concepts
    WHERE locale_preferred = 1 AND voided = 0 GROUP BY concept_id
)
SELECT p.person_id,
       CASE WHEN p.voided = 0 THEN p.gender END AS gender,
       CASE WHEN p.voided = 0 THEN p.birthdate END AS birthdate,
       replace(ids.clinic, '-', '') AS clinic_number,
       ids.infant_id,
       coalesce(ids.maternal, ids.universal) AS mnch_id,
       occ.name AS occupation,
       edu.name AS education
FROM person p
LEFT JOIN ids ON ids.person_id = p.person_id
LEFT JOIN attrs ON attrs.person_id = p.person_id
LEFT JOIN names occ ON occ.concept_id = TRY_CAST(attrs.occupation_code AS INTEGER)
                   AND TRY_CAST(attrs.occupation_code AS INTEGER) <> 5622
LEFT JOIN names edu ON edu.concept_id = TRY_CAST(attrs.education_code AS INTEGER)
                   AND TRY_CAST(attrs.education_code AS INTEGER) <> 5622
