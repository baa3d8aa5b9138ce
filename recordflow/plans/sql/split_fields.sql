-- One row per comma field of each line (a trailing CR removed), trailing empty fields dropped.
WITH l AS (SELECT line_id, regexp_replace(value, '\r$', '') AS line FROM facility_csv_lines),
f AS (SELECT line_id, CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, ',+$', '') = '' THEN []::VARCHAR[]
                           ELSE string_split(regexp_replace(line, ',+$', ''), ',') END AS f FROM l)
SELECT line_id, (generate_subscripts(f, 1) - 1)::INTEGER AS pos, unnest(f) AS field FROM f
