-- Payload fields 0 to 3 (trailing empty fields dropped) as row key, family, qualifier, value.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, topic, "partition" AS src_partition, "offset" AS src_offset FROM topic_records),
r AS (SELECT *, CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                     ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS f
      FROM d WHERE v IS NOT NULL)
SELECT topic, src_partition, src_offset, f[1] AS row_key, f[2] AS family, f[3] AS qualifier, f[4] AS cell_value
FROM r WHERE len(f) >= 4
