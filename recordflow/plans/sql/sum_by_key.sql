-- Sum of the lenient integer of tab field 4 per tab field 0 (trailing empty fields dropped).
-- Records: each line, a trailing CR removed, is a quote-aware CSV record; empty lines give none.
-- Lenient integer: optional padding and sign, digits, a truncated fraction; else or beyond 32 bits null.
WITH l AS (SELECT regexp_replace(value, '\r$', '') AS line FROM facility_tsv_lines),
f AS (SELECT CASE WHEN line = '' THEN [''] WHEN regexp_replace(line, '\t+$', '') = '' THEN []::VARCHAR[]
                  ELSE string_split(regexp_replace(line, '\t+$', ''), chr(9)) END AS f FROM l),
p AS (SELECT f[1] AS key, (CASE WHEN regexp_matches(f[5], '^[\x00-\x20\x7f]*([+-]?)([0-9]*)(\.[0-9]*)?[\x00-\x20\x7f]*$')
       AND (regexp_extract(f[5], '^[\x00-\x20\x7f]*([+-]?)([0-9]*)(\.[0-9]*)?[\x00-\x20\x7f]*$', 2) <> ''
            OR regexp_extract(f[5], '^[\x00-\x20\x7f]*([+-]?)([0-9]*)(\.[0-9]*)?[\x00-\x20\x7f]*$', 3) <> '')
      THEN TRY_CAST(regexp_extract(f[5], '^[\x00-\x20\x7f]*([+-]?)([0-9]*)(\.[0-9]*)?[\x00-\x20\x7f]*$', 1) || '0'
                    || regexp_extract(f[5], '^[\x00-\x20\x7f]*([+-]?)([0-9]*)(\.[0-9]*)?[\x00-\x20\x7f]*$', 2) AS INTEGER) END) AS n FROM f)
SELECT key, sum(n)::BIGINT AS total FROM p WHERE n IS NOT NULL GROUP BY 1
