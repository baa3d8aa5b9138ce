-- Text before the first comma of each line (a trailing CR removed); never null.
SELECT line_id, coalesce(split_part(regexp_replace(value, '\r$', ''), ',', 1), '') AS first_field
FROM facility_csv_lines
