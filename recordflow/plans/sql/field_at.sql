-- Comma field 2 of each line that has one (trailing empty fields dropped).
WITH l AS (SELECT line_id, regexp_replace(value, '\r$', '') AS line FROM facility_csv_lines),
f AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM l)
SELECT line_id, f[3] AS field FROM f WHERE len(f) >= 3
