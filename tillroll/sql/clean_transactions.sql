-- Silver transactions without the job clock: the latest-loaded row per (transaction_id, line_id),
-- ties broken by source file and then every other column, NULL lowest.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY transaction_id, line_id
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, channel_id DESC NULLS LAST, channel_desc DESC NULLS LAST, transaction_date DESC NULLS LAST, transaction_type DESC NULLS LAST, sku_id DESC NULLS LAST, store_id_origin DESC NULLS LAST, store_id_fullfilled DESC NULLS LAST, order_fulfillment_method DESC NULLS LAST, quantity_sold DESC NULLS LAST, current_msrp DESC NULLS LAST, unit_retail_price DESC NULLS LAST, discount_amount DESC NULLS LAST, unit_net_selling_price DESC NULLS LAST, total_extended_line_amount DESC NULLS LAST, unit_cost DESC NULLS LAST, total_cost DESC NULLS LAST, price_status DESC NULLS LAST, clearance_indicator DESC NULLS LAST, launch_date DESC NULLS LAST, launch_price DESC NULLS LAST, created_timestamp DESC NULLS LAST, updated_timestamp DESC NULLS LAST
  ) AS rn
  FROM bronze_transactions
)
SELECT
  channel_id,
  channel_desc,
  transaction_id,
  transaction_date,
  transaction_type,
  line_id,
  sku_id,
  store_id_origin,
  store_id_fullfilled,
  order_fulfillment_method,
  quantity_sold,
  current_msrp,
  unit_retail_price,
  discount_amount,
  unit_net_selling_price,
  total_extended_line_amount,
  unit_cost,
  total_cost,
  price_status,
  clearance_indicator,
  launch_date,
  launch_price,
  CASE WHEN regexp_full_match(created_timestamp, '\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}')
       THEN try_strptime(created_timestamp, '%Y-%m-%d-%H.%M.%S.%f') END AS created_timestamp,
  CASE WHEN regexp_full_match(updated_timestamp, '\d{4}-\d{2}-\d{2}-\d{2}\.\d{2}\.\d{2}\.\d{6}')
       THEN try_strptime(updated_timestamp, '%Y-%m-%d-%H.%M.%S.%f') END AS updated_timestamp,
  _source_file,
  _loaded_at,
  CASE WHEN transaction_id IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_transaction_id,
  CASE WHEN sku_id IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_sku_id,
  CASE WHEN store_id_origin IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_store_id,
  CASE WHEN quantity_sold IS NULL OR quantity_sold < 0 THEN 'FAIL' ELSE 'PASS' END AS dq_quantity,
  CASE WHEN total_extended_line_amount IS NULL OR total_extended_line_amount < 0 THEN 'FAIL' ELSE 'PASS' END AS dq_amount
FROM ranked WHERE rn = 1
