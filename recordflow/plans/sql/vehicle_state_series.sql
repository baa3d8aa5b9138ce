-- For each vehicle and minute with a reading, the newest reading of each kind up to its end.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, topic, "partition" AS src_partition, "offset" AS src_offset, "timestamp" AS ts FROM topic_records),
r AS (SELECT *, CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f
      FROM d WHERE v IS NOT NULL),
c AS (SELECT DISTINCT f[1] AS row_key, f[3] AS qualifier, f[4]::DOUBLE AS v, ts, src_partition, src_offset FROM r
      WHERE topic = 'vehicle-telemetry' AND len(f) >= 4 AND f[2] = 'driverInfo'
        AND f[3] IN ('speed', 'rpm', 'fuel_pct', 'lat', 'lon')
        AND regexp_full_match(f[4], '-?[0-9]{1,9}(\.[0-9]{1,9})?')),
m AS (SELECT DISTINCT row_key, date_trunc('minute', ts) AS minute FROM c)
SELECT m.row_key, m.minute,
       max(CASE WHEN qualifier = 'speed' THEN {'t': x.ts, 'p': src_partition, 'o': src_offset, 'v': v} END).v AS speed,
       max(CASE WHEN qualifier = 'rpm' THEN {'t': x.ts, 'p': src_partition, 'o': src_offset, 'v': v} END).v AS rpm,
       max(CASE WHEN qualifier = 'fuel_pct' THEN {'t': x.ts, 'p': src_partition, 'o': src_offset, 'v': v} END).v AS fuel_pct,
       max(CASE WHEN qualifier = 'lat' THEN {'t': x.ts, 'p': src_partition, 'o': src_offset, 'v': v} END).v AS lat,
       max(CASE WHEN qualifier = 'lon' THEN {'t': x.ts, 'p': src_partition, 'o': src_offset, 'v': v} END).v AS lon
FROM m JOIN c x ON x.row_key = m.row_key AND x.ts < m.minute + INTERVAL 1 MINUTE
GROUP BY m.row_key, m.minute
