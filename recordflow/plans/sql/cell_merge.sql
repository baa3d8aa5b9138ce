-- Stored cells merged with telemetry payload cells versioned by record time in milliseconds.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, "partition" AS p, "offset" AS o, (epoch_us("timestamp") // 1000)::BIGINT AS version
           FROM topic_records WHERE topic = 'vehicle-telemetry'),
inc AS (SELECT *, CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f
        FROM d WHERE v IS NOT NULL),
u AS (SELECT row_key, family, qualifier, version, 0 AS side, NULL::INTEGER AS p, NULL::BIGINT AS o, value AS cell_value
      FROM stored_cells
      UNION ALL
      SELECT f[1], f[2], f[3], version, 1, p, o, f[4] FROM inc WHERE len(f) >= 4),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                                   ORDER BY version DESC, side DESC, p DESC, o DESC, cell_value DESC) AS rn FROM u)
SELECT row_key, family, qualifier, version, cell_value, CASE WHEN side = 1 THEN 'incoming' ELSE 'stored' END AS source
FROM r WHERE rn = 1
