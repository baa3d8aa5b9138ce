-- Agencies of the tab-separated exports split across spellings that differ only in case or
-- surrounding Java white space.
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM facility_tsv_lines),
k AS (SELECT split_part(line, chr(9), 1) AS key FROM l WHERE NOT regexp_matches(line, '^\t+$')),
n AS (SELECT lower(regexp_replace(key,
        '^[\x09-\x0d\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]+|[\x09-\x0d\x1c-\x20\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200a}\x{2028}\x{2029}\x{205f}\x{3000}]+$',
        '', 'g')) AS agency, key
      FROM k)
SELECT agency, count(*) AS n_lines, count(DISTINCT key) AS n_variants, min(key) AS first_variant,
       max(key) AS last_variant
FROM n GROUP BY 1 HAVING count(DISTINCT key) > 1
