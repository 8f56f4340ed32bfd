-- KPI row over all dates of the daily sales mart.
WITH d AS (SELECT sum(total_revenue) AS total_revenue, sum(gross_profit) AS gross_profit,
  CAST(sum(total_units_sold) AS BIGINT) AS units_sold FROM daily_sales_summary)
SELECT total_revenue, gross_profit,
  CASE WHEN total_revenue = 0 OR total_revenue IS NULL THEN NULL ELSE 100 * gross_profit / total_revenue END AS margin_pct,
  units_sold, (SELECT count_if(store_status = 'Aperto') FROM clean_store) AS operating_stores
FROM d
