-- Silver fact rows with a failing flag and the marts that leave them out.
SELECT 'transactions' AS table_name,
  coalesce(transaction_id, 'NULL') || '|' || coalesce(CAST(line_id AS VARCHAR), 'NULL') AS key_text, _loaded_at,
  list_filter([CASE WHEN dq_transaction_id = 'FAIL' THEN 'dq_transaction_id' END, CASE WHEN dq_sku_id = 'FAIL' THEN 'dq_sku_id' END,
    CASE WHEN dq_store_id = 'FAIL' THEN 'dq_store_id' END, CASE WHEN dq_quantity = 'FAIL' THEN 'dq_quantity' END,
    CASE WHEN dq_amount = 'FAIL' THEN 'dq_amount' END], lambda x: x IS NOT NULL) AS failed_flags,
  list_filter([CASE WHEN dq_transaction_id = 'FAIL' OR dq_quantity = 'FAIL' OR dq_amount = 'FAIL' THEN 'daily_sales_summary' END,
    CASE WHEN dq_transaction_id = 'FAIL' OR dq_quantity = 'FAIL' THEN 'product_sales_performance' END], lambda x: x IS NOT NULL) AS gated_out_of
FROM clean_transactions
WHERE 'FAIL' IN (dq_transaction_id, dq_sku_id, dq_store_id, dq_quantity, dq_amount)
UNION ALL
SELECT 'inventory',
  coalesce(channel_id, 'NULL') || '|' || coalesce(sku_id, 'NULL') || '|' || coalesce(CAST(store_id AS VARCHAR), 'NULL')
    || '|' || coalesce(CAST(inventory_date AS VARCHAR), 'NULL'), _loaded_at,
  list_filter([CASE WHEN dq_sku_id = 'FAIL' THEN 'dq_sku_id' END, CASE WHEN dq_store_id = 'FAIL' THEN 'dq_store_id' END,
    CASE WHEN dq_inventory_date = 'FAIL' THEN 'dq_inventory_date' END, CASE WHEN dq_onhand_qty = 'FAIL' THEN 'dq_onhand_qty' END], lambda x: x IS NOT NULL),
  list_filter([CASE WHEN dq_sku_id = 'FAIL' OR dq_store_id = 'FAIL' THEN 'inventory_health' END], lambda x: x IS NOT NULL)
FROM clean_inventory
WHERE 'FAIL' IN (dq_sku_id, dq_store_id, dq_inventory_date, dq_onhand_qty)
