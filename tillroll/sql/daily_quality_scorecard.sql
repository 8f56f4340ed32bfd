-- Per business date and flag of both Silver fact tables.
WITH f AS (
  SELECT 'transactions' AS table_name, transaction_date AS business_date, flag, v
  FROM clean_transactions UNPIVOT (v FOR flag IN (dq_transaction_id, dq_sku_id, dq_store_id, dq_quantity, dq_amount))
  UNION ALL
  SELECT 'inventory', inventory_date, flag, v
  FROM clean_inventory UNPIVOT (v FOR flag IN (dq_sku_id, dq_store_id, dq_inventory_date, dq_onhand_qty))
)
SELECT table_name, business_date, flag, count(*) AS rows, count_if(v = 'FAIL') AS failed, count_if(v = 'FAIL') / count(*) AS fail_rate
FROM f GROUP BY table_name, business_date, flag
