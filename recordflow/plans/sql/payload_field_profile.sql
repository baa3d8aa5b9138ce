-- Rows per topic and number of payload comma fields (trailing empty fields dropped).
-- Bytes that never occur in UTF-8 (C0, C1, F5 to FF) become U+FFFD (EF BF BD).
WITH d AS (SELECT topic, decode(from_hex(array_to_string(list_transform(regexp_extract_all(hex(value), '..'), lambda x: CASE WHEN x IN ('C0', 'C1', 'F5', 'F6', 'F7', 'F8', 'F9', 'FA', 'FB', 'FC', 'FD', 'FE', 'FF') THEN 'EFBFBD' ELSE x END), ''))) AS v FROM topic_records)
SELECT topic,
       CASE WHEN v IS NULL THEN NULL WHEN v = '' THEN 1 WHEN regexp_replace(v, ',+$', '') = '' THEN 0
            ELSE len(string_split(regexp_replace(v, ',+$', ''), ',')) END::INTEGER AS n_fields,
       count(*) AS n
FROM d GROUP BY ALL
