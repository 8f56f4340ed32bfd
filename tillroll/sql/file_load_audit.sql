-- Per Bronze table and source file: rows, load times and landing listing.
WITH b AS (
  SELECT 'transactions' AS table_name, _source_file, _loaded_at FROM bronze_transactions
  UNION ALL SELECT 'inventory', _source_file, _loaded_at FROM bronze_inventory
  UNION ALL SELECT 'product', _source_file, _loaded_at FROM bronze_product
  UNION ALL SELECT 'store', _source_file, _loaded_at FROM bronze_store
), a AS (SELECT file_path, count(*) AS arrivals FROM landing_files GROUP BY file_path)
SELECT table_name, _source_file, count(*) AS rows, min(_loaded_at) AS first_loaded_at, max(_loaded_at) AS last_loaded_at,
  count(DISTINCT _loaded_at) AS loads, max(a.arrivals) IS NOT NULL AS listed, coalesce(max(a.arrivals), 0) AS arrivals
FROM b LEFT JOIN a ON a.file_path = b._source_file GROUP BY table_name, _source_file
