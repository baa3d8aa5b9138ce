-- Dense numbers 1..N in (topic, partition, offset) order.
SELECT topic, "partition", "offset", row_number() OVER (ORDER BY topic, "partition", "offset") AS seq
FROM topic_records
