-- The latest load attempt and the latest sales date.
WITH r AS (SELECT * FROM run_log ORDER BY run_timestamp DESC, run_id DESC LIMIT 1)
SELECT CAST(r.run_timestamp AS DATE) AS last_load_date, r.run_type, r.status, r.run_timestamp,
  (SELECT max(transaction_date) FROM daily_sales_summary) AS latest_sales_date
FROM r
