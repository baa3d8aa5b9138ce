-- Lines (a trailing CR removed) with a character outside Java white space.
SELECT line_id, line AS value
FROM (SELECT line_id, regexp_replace(value, '\r$', '') AS line FROM facility_csv_lines)
WHERE regexp_matches(line, '[^\x09-\x0d\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]')
