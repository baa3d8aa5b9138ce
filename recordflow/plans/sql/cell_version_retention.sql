-- The newest max_versions distinct versions of each vehicle_cells coordinate.
WITH fam AS (SELECT family, max(max_versions) AS mv FROM cell_families WHERE table_name = 'vehicle_cells' GROUP BY family),
v AS (SELECT row_key, family, qualifier, version, max(value) AS cell_value FROM stored_cells GROUP BY ALL),
r AS (SELECT v.*, fam.mv,
             row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rank
      FROM v JOIN fam USING (family))
SELECT row_key, family, qualifier, version, cell_value, rank::INTEGER AS rank FROM r WHERE rank <= mv
