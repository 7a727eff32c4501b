-- Record-linkage key per non-voided person: gender, given name, Soundex of given and family names, birth year.
WITH names AS (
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
)
SELECT person_id, gender || given_name || gs || fs || strftime(birthdate, '%Y') AS Pkv FROM coded
