-- Messages re-keyed by payload field 0 (trailing empty fields dropped); second is the old
-- message's rendering. Null and all-comma payloads are rejected.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(key), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS k, decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, topic, "partition" AS src_partition, "offset" AS src_offset FROM topic_records)
SELECT CASE WHEN v = '' THEN '' ELSE string_split(regexp_replace(v, ',+$', ''), ',')[1] END AS first,
       'KafkaMessage(first=' || coalesce(k, 'null') || ', second=' || v || ')' AS second,
       topic, src_partition, src_offset
FROM d
WHERE v IS NOT NULL AND NOT regexp_matches(v, '^,+$')
