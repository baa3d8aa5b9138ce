-- Per topic and decoded key with any repeat: rows, positions, redeliveries and repeated payloads.
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT topic, decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(key), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS key, decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS value, "partition" AS p, "offset" AS o FROM topic_records),
g AS (SELECT topic, key, value, count(*) AS n, count(DISTINCT (p, o)) AS np FROM d GROUP BY ALL),
k AS (SELECT topic, key, CAST(sum(n) AS BIGINT) AS n_rows, CAST(sum(np) AS BIGINT) AS n_positions,
             CAST(sum(n) - sum(np) AS BIGINT) AS n_redelivered, CAST(sum(np) - count(*) AS BIGINT) AS n_repeated
      FROM g GROUP BY ALL)
SELECT * FROM k WHERE n_redelivered > 0 OR n_repeated > 0
