-- Rows, distinct offsets and ranges per topic partition.
SELECT topic, "partition", count(*) AS n_rows, count(DISTINCT "offset") AS n_offsets,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp")::TIMESTAMP AS min_ts, max("timestamp")::TIMESTAMP AS max_ts
FROM topic_records GROUP BY ALL
