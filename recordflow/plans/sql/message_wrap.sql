-- Every record as a message: first is the key, second the payload.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(key), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS first, decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS second, topic, "partition" AS src_partition, "offset" AS src_offset
FROM topic_records
