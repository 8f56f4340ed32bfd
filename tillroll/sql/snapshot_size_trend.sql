-- Dimension sizes per run and their change since the nearest earlier known value.
WITH w AS (
  SELECT run_id, run_timestamp, product_rows, store_rows,
    last_value(product_rows IGNORE NULLS) OVER (ORDER BY run_timestamp, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pp,
    last_value(store_rows IGNORE NULLS) OVER (ORDER BY run_timestamp, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ps
  FROM run_log
)
SELECT run_id, run_timestamp, product_rows, store_rows, product_rows - pp AS product_change, store_rows - ps AS store_change,
  CASE WHEN product_rows - pp IS NULL OR store_rows - ps IS NULL THEN NULL
       ELSE (product_rows - pp > 0 AND store_rows - ps > 0) END AS accumulating
FROM w
