-- Minutes from first arrival to load for landed files found in Bronze.
WITH f AS (SELECT file_path, feed, min(arrived_at) AS arrived_at FROM landing_files GROUP BY file_path, feed),
b AS (
  SELECT 'Transactions' AS feed, _source_file AS file_path, min(_loaded_at) AS loaded_at FROM bronze_transactions GROUP BY 2
  UNION ALL SELECT 'Inventory', _source_file, min(_loaded_at) FROM bronze_inventory GROUP BY 2
  UNION ALL SELECT 'Product', _source_file, min(_loaded_at) FROM bronze_product GROUP BY 2
  UNION ALL SELECT 'Store', _source_file, min(_loaded_at) FROM bronze_store GROUP BY 2
)
SELECT f.file_path, f.feed, f.arrived_at, b.loaded_at,
  (epoch_us(b.loaded_at) - epoch_us(f.arrived_at)) / 60e6 AS latency_min,
  (epoch_us(b.loaded_at) - epoch_us(f.arrived_at)) / 60e6 <= 30 AS within_goal
FROM f JOIN b ON b.file_path = f.file_path AND b.feed = f.feed
