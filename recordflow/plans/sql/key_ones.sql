-- First tab field of each line with a count of one; non-empty tab-only lines are rejected.
WITH l AS (SELECT line_id, regexp_replace(value, '\r$', '') AS line FROM facility_tsv_lines)
SELECT line_id, split_part(line, chr(9), 1) AS key, 1 AS n FROM l WHERE NOT regexp_matches(line, '^\t+$')
