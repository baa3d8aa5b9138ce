-- The declared families of the two created tables, as read back from them.
SELECT DISTINCT table_name, family, max_versions
FROM cell_families
WHERE table_name IN ('vehicle_cells', 'alert_cells')
