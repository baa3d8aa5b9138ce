-- Records the message-layout ingest rejects, first matching reason.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(key), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS k, decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v, topic, "partition" AS src_partition, "offset" AS src_offset FROM topic_records),
r AS (SELECT *, CASE
        WHEN v IS NULL THEN 'null_payload'
        WHEN regexp_matches(v, '^,+$') THEN 'no_fields'
        WHEN len(string_split(regexp_replace('KafkaMessage(first=' || coalesce(k, 'null') || ', second=' || v || ')', ',+$', ''), ',')) < 4
          THEN 'too_few_fields' END AS reason
      FROM d)
SELECT topic, src_partition, src_offset, reason FROM r WHERE reason IS NOT NULL
