-- 4-byte big-endian two's complement of partition and offset; UTF-8 bytes of the decoded key.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
SELECT topic, "partition", "offset",
       from_hex(lpad(upper(to_hex(("partition"::BIGINT) & 4294967295)), 8, '0')) AS partition_bytes,
       from_hex(lpad(upper(to_hex(("offset") & 4294967295)), 8, '0')) AS offset_bytes,
       encode(decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(key), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), '')))) AS key_bytes
FROM topic_records
