-- Monthly sales per region and country.
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, region, country,
  sum(total_revenue) AS revenue, sum(gross_profit) AS gross_profit, CAST(sum(total_units_sold) AS BIGINT) AS units,
  count(DISTINCT store_id) AS stores, count(DISTINCT transaction_date) AS days
FROM daily_sales_summary GROUP BY ALL
