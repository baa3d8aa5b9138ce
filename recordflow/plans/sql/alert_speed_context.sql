-- Alerts with the newest earlier speed of the same row key.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, topic, "partition" AS src_partition, "offset" AS src_offset, "timestamp" AS ts FROM topic_records),
r AS (SELECT *, CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f
      FROM d WHERE v IS NOT NULL),
c AS (SELECT DISTINCT topic, src_partition, src_offset, ts, f[1] AS row_key, f[2] AS family, f[3] AS qualifier, f[4] AS v
      FROM r WHERE len(f) >= 4),
speeds AS (SELECT * FROM c WHERE topic = 'vehicle-telemetry' AND family = 'driverInfo' AND qualifier = 'speed'
           AND regexp_full_match(v, '[0-9]{1,9}(\.[0-9]{1,9})?'))
SELECT a.src_partition, a.src_offset, a.row_key, a.v AS alert, a.ts AS alert_ts, s.v::DOUBLE AS speed, s.ts AS speed_ts
FROM c a LEFT JOIN speeds s ON s.row_key = a.row_key AND s.ts <= a.ts
WHERE a.topic = 'vehicle-alerts'
QUALIFY row_number() OVER (PARTITION BY a.src_partition, a.src_offset
                           ORDER BY s.ts DESC NULLS LAST, s.src_partition DESC, s.src_offset DESC) = 1
