-- Date span and rows of both Silver fact tables.
SELECT 'transactions' AS table_name, min(transaction_date) AS min_date, max(transaction_date) AS max_date,
  count(*) AS rows, count_if(transaction_date IS NULL) AS null_dates FROM clean_transactions
UNION ALL
SELECT 'inventory', min(inventory_date), max(inventory_date), count(*), count_if(inventory_date IS NULL) FROM clean_inventory
