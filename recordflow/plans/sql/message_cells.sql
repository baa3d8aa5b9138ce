-- Comma field 3 (zero-based, trailing empty fields dropped) of each record's rendering.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(key), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS k, decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, topic, "partition" AS src_partition, "offset" AS src_offset FROM topic_records),
r AS (SELECT *, string_split(regexp_replace('KafkaMessage(first=' || coalesce(k, 'null') || ', second=' || v || ')', ',+$', ''), ',') AS f
      FROM d WHERE v IS NOT NULL AND NOT regexp_matches(v, '^,+$'))
SELECT topic, src_partition, src_offset, 'driverInfo' AS family, 'kafka' AS qualifier, f[4] AS cell_value
FROM r WHERE len(f) >= 4
