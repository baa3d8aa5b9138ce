-- Current value per coordinate: greatest version, then greatest value in byte order.
SELECT row_key, family, qualifier, version, cell_value
FROM (SELECT row_key, family, qualifier, version, value AS cell_value,
             row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC, value DESC) AS rn
      FROM stored_cells)
WHERE rn = 1
