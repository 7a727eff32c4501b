-- People flagged as test patients by a non-voided attribute 28 equal to 'true' in any case.
SELECT DISTINCT person_id
FROM person_attribute
WHERE voided = 0 AND person_attribute_type_id = 28 AND lower(value) = 'true'
