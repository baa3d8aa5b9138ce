-- Per topic partition: rows, late rows and the greatest lag behind the newest earlier time.
WITH r AS (
  SELECT topic, "partition", "timestamp" AS ts,
         max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM topic_records)
SELECT topic, "partition", count(*) AS n_rows,
       count(*) FILTER (WHERE prior > ts) AS n_late,
       max(CAST(greatest(coalesce(epoch_us(prior) - epoch_us(ts), 0), 0) AS DOUBLE) / 1e6) AS max_lag_seconds
FROM r GROUP BY 1, 2
