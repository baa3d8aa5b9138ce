-- For each vehicle's last position, the nearest facility by comparing it with all of them.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
-- Records: each line, a trailing CR removed, is a quote-aware CSV record.
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, topic, "partition" AS src_partition, "offset" AS src_offset, "timestamp" AS ts FROM topic_records),
r AS (SELECT *, CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f
      FROM d WHERE v IS NOT NULL),
c AS (SELECT f[1] AS row_key, f[3] AS qualifier, f[4]::DOUBLE AS degrees, ts, src_partition, src_offset FROM r
      WHERE topic = 'vehicle-telemetry' AND len(f) >= 4 AND f[2] = 'driverInfo' AND f[3] IN ('lat', 'lon')
        AND CASE WHEN regexp_full_match(f[4], '-?[0-9]{1,3}(\.[0-9]{1,9})?')
                 THEN abs(f[4]::DOUBLE) <= CASE WHEN f[3] = 'lat' THEN 90 ELSE 180 END ELSE false END),
last AS (SELECT row_key, qualifier, degrees FROM c
         QUALIFY row_number() OVER (PARTITION BY row_key, qualifier
                                    ORDER BY ts DESC, src_partition DESC, src_offset DESC) = 1),
vehicles AS (SELECT a.row_key, a.degrees AS lat, o.degrees AS lon FROM last a JOIN last o USING (row_key)
             WHERE a.qualifier = 'lat' AND o.qualifier = 'lon'),
fields AS (SELECT line_id, list_transform(regexp_extract_all(',' || regexp_replace(value, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
                                          lambda x: CASE WHEN x[1] = '"' AND length(x) >= 2 AND x[-1] = '"'
                                                         THEN replace(x[2:-2], '""', '"') ELSE x END) AS g
           FROM facility_csv_lines),
cameras AS (SELECT line_id, g[11]::DOUBLE AS lat, g[12]::DOUBLE AS lon FROM fields
            WHERE CASE WHEN regexp_full_match(g[11], '-?[0-9]{1,3}(\.[0-9]{1,9})?')
                        AND regexp_full_match(g[12], '-?[0-9]{1,3}(\.[0-9]{1,9})?')
                       THEN abs(g[11]::DOUBLE) <= 90 AND abs(g[12]::DOUBLE) <= 180 ELSE false END),
away AS (SELECT row_key, v.lat, v.lon, line_id,
                2 * 6371 * asin(sqrt(least(1, pow(sin(radians(c.lat - v.lat) / 2), 2)
                  + cos(radians(v.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lon - v.lon) / 2), 2)))) AS distance_km
         FROM vehicles v LEFT JOIN cameras c ON true)
SELECT * FROM away
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY distance_km NULLS LAST, line_id) = 1
