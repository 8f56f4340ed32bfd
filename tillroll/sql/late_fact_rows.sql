-- Per Bronze fact file: rows dated before the file's own business day.
WITH t AS (
  SELECT 'transactions' AS table_name, _source_file, transaction_date AS d FROM bronze_transactions
  UNION ALL SELECT 'inventory', _source_file, inventory_date FROM bronze_inventory
), f AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(_source_file, '^(?:historic_data/)?(\d{4}-\d{2}-\d{2})/', 1), '') AS DATE) AS file_date FROM t
)
SELECT table_name, _source_file, file_date, count(*) AS rows,
  count_if(d < file_date - INTERVAL 1 DAY) AS late_rows, min(d) AS oldest_date, count_if(d IS NULL) AS null_dates
FROM f GROUP BY table_name, _source_file, file_date
