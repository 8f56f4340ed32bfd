-- Rows per table and layer; distinct keys for Bronze and Silver.
SELECT 'bronze' AS layer, 'transactions' AS table_name, count(*) AS rows, count(DISTINCT (transaction_id, line_id)) AS distinct_keys FROM bronze_transactions
UNION ALL SELECT 'bronze', 'inventory', count(*), count(DISTINCT (channel_id, sku_id, store_id, inventory_date)) FROM bronze_inventory
UNION ALL SELECT 'bronze', 'product', count(*), count(DISTINCT (sku_id,)) FROM bronze_product
UNION ALL SELECT 'bronze', 'store', count(*), count(DISTINCT (store_id,)) FROM bronze_store
UNION ALL SELECT 'silver', 'transactions', count(*), count(DISTINCT (transaction_id, line_id)) FROM clean_transactions
UNION ALL SELECT 'silver', 'inventory', count(*), count(DISTINCT (channel_id, sku_id, store_id, inventory_date)) FROM clean_inventory
UNION ALL SELECT 'silver', 'product', count(*), count(DISTINCT (sku_id,)) FROM clean_product
UNION ALL SELECT 'silver', 'store', count(*), count(DISTINCT (store_id,)) FROM clean_store
UNION ALL SELECT 'gold', 'daily_sales_summary', count(*), NULL FROM daily_sales_summary
UNION ALL SELECT 'gold', 'product_sales_performance', count(*), NULL FROM product_sales_performance
UNION ALL SELECT 'gold', 'inventory_health', count(*), NULL FROM inventory_health
