-- Failure counts and rates of the sixteen quality flags.
WITH f AS (
  SELECT 'transactions' AS table_name, 'dq_transaction_id' AS flag, dq_transaction_id AS v FROM clean_transactions
  UNION ALL SELECT 'transactions', 'dq_sku_id', dq_sku_id FROM clean_transactions
  UNION ALL SELECT 'transactions', 'dq_store_id', dq_store_id FROM clean_transactions
  UNION ALL SELECT 'transactions', 'dq_quantity', dq_quantity FROM clean_transactions
  UNION ALL SELECT 'transactions', 'dq_amount', dq_amount FROM clean_transactions
  UNION ALL SELECT 'inventory', 'dq_sku_id', dq_sku_id FROM clean_inventory
  UNION ALL SELECT 'inventory', 'dq_store_id', dq_store_id FROM clean_inventory
  UNION ALL SELECT 'inventory', 'dq_inventory_date', dq_inventory_date FROM clean_inventory
  UNION ALL SELECT 'inventory', 'dq_onhand_qty', dq_onhand_qty FROM clean_inventory
  UNION ALL SELECT 'product', 'dq_sku_id', dq_sku_id FROM clean_product
  UNION ALL SELECT 'product', 'dq_product_status', dq_product_status FROM clean_product
  UNION ALL SELECT 'product', 'dq_price', dq_price FROM clean_product
  UNION ALL SELECT 'store', 'dq_store_id', dq_store_id FROM clean_store
  UNION ALL SELECT 'store', 'dq_store_name', dq_store_name FROM clean_store
  UNION ALL SELECT 'store', 'dq_store_status', dq_store_status FROM clean_store
  UNION ALL SELECT 'store', 'dq_open_date', dq_open_date FROM clean_store
)
SELECT table_name, flag, count(*) AS rows, count_if(v = 'FAIL') AS failed,
  CASE WHEN count(*) = 0 THEN NULL ELSE count_if(v = 'FAIL') / count(*) END AS fail_rate
FROM f GROUP BY table_name, flag
