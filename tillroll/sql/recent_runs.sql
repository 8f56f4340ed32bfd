-- The five newest load attempts.
SELECT CAST(row_number() OVER (ORDER BY run_timestamp DESC, run_id DESC) AS INTEGER) AS position,
  run_id, run_timestamp, run_type, status, product_rows, store_rows
FROM run_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 5
