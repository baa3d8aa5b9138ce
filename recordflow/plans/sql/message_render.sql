-- The text form KafkaMessage(first=K, second=P) of every record, null written as null.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(key), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS k, decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, topic, "partition" AS src_partition, "offset" AS src_offset FROM topic_records)
SELECT topic, src_partition, src_offset,
       'KafkaMessage(first=' || coalesce(k, 'null') || ', second=' || coalesce(v, 'null') || ')' AS rendered
FROM d
