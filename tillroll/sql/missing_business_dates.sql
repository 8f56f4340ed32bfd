-- Calendar dates with no row inside each fact table's date span.
WITH t AS (SELECT DISTINCT transaction_date AS d FROM clean_transactions WHERE transaction_date IS NOT NULL),
i AS (SELECT DISTINCT inventory_date AS d FROM clean_inventory WHERE inventory_date IS NOT NULL),
tc AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM t),
ic AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM i)
SELECT 'transactions' AS table_name, d AS missing_date FROM tc WHERE d NOT IN (SELECT d FROM t)
UNION ALL
SELECT 'inventory', d FROM ic WHERE d NOT IN (SELECT d FROM i)
