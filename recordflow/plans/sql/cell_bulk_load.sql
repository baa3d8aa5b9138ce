-- Cells of declared families, cut by row key: a region takes row keys until a sixteenth of all cells comes before them.
WITH c AS (SELECT row_key, family, qualifier, version, max(value) AS cell_value FROM stored_cells
           WHERE family IN (SELECT family FROM cell_families WHERE table_name = 'vehicle_cells') GROUP BY ALL),
k AS (SELECT row_key, count(*) AS n FROM c GROUP BY row_key),
b AS (SELECT row_key, coalesce(sum(n) OVER (ORDER BY row_key ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
             sum(n) OVER () AS total FROM k),
r AS (SELECT row_key, dense_rank() OVER (ORDER BY floor(before * 16 / total))::INTEGER AS region FROM b)
SELECT region, row_number() OVER (PARTITION BY region ORDER BY row_key, family, qualifier, version DESC) AS position,
       row_key, family, qualifier, version, cell_value
FROM c JOIN r USING (row_key)
