-- Each distinct stored list of drug codes as drug names joined by ' + '.
WITH codes AS (
    SELECT DISTINCT codes FROM (
        SELECT unnest([arv_first_regimen, cur_arv_meds]) AS codes FROM hiv_summary
    ) WHERE codes IS NOT NULL
), items AS (
    SELECT codes, i AS pos, trim(string_split(codes, '##')[i]) AS item
    FROM codes, range(1, len(string_split(codes, '##')) + 1) t(i)
), names AS (
    SELECT concept_id, min(name) AS name FROM concepts
    WHERE locale_preferred = 1 AND voided = 0 GROUP BY concept_id
), named AS (
    SELECT items.codes, items.pos, coalesce(names.name, items.item) AS name
    FROM items LEFT JOIN names ON names.concept_id = TRY_CAST(items.item AS INTEGER)
    WHERE items.item <> ''
)
SELECT c.codes, coalesce(string_agg(n.name, ' + ' ORDER BY n.pos), '') AS names
FROM codes c LEFT JOIN named n ON n.codes = c.codes
GROUP BY c.codes
