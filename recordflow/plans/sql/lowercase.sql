-- Every line lower-cased.
SELECT line_id, lower(value) AS lowered FROM facility_csv_lines
