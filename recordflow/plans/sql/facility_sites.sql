-- Facilities of both exports with the first record of their site, found by comparing all positions.
WITH RECURSIVE c AS (SELECT 'csv' AS source, line_id,
                  list_transform(regexp_extract_all(',' || regexp_replace(value, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
                                 lambda x: CASE WHEN x[1] = '"' AND length(x) >= 2 AND x[-1] = '"'
                                                THEN replace(x[2:-2], '""', '"') ELSE x END) AS g
           FROM facility_csv_lines
           UNION ALL
           SELECT 'tsv', line_id, string_split(regexp_replace(value, '\r$', ''), chr(9)) FROM facility_tsv_lines),
d AS (SELECT source, line_id, g[11]::DOUBLE AS lat, g[12]::DOUBLE AS lon FROM c
      WHERE CASE WHEN regexp_full_match(g[11], '-?[0-9]{1,3}(\.[0-9]{1,9})?')
                  AND regexp_full_match(g[12], '-?[0-9]{1,3}(\.[0-9]{1,9})?')
                 THEN abs(g[11]::DOUBLE) <= 90 AND abs(g[12]::DOUBLE) <= 180 ELSE false END),
p AS MATERIALIZED (SELECT lat, lon, row_number() OVER () AS id, min((source, line_id)) AS first FROM d GROUP BY lat, lon),
e AS MATERIALIZED (SELECT a.id AS a, b.id AS b FROM p a JOIN p b
      ON b.lat BETWEEN a.lat - 0.001 AND a.lat + 0.001 AND a.id <> b.id
      AND 2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
        + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) <= 0.05),
reach(id, other) AS (SELECT id, id FROM p UNION SELECT reach.id, e.b FROM reach JOIN e ON e.a = reach.other),
s AS (SELECT reach.id, min(p.first) AS first FROM reach JOIN p ON p.id = reach.other GROUP BY reach.id)
SELECT d.source, d.line_id, s.first[1] AS site_source, s.first[2] AS site_line_id
FROM d JOIN p USING (lat, lon) JOIN s ON s.id = p.id
