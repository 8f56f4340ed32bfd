-- Revenue, profit and units per day.
SELECT transaction_date AS period_start, sum(total_revenue) AS revenue, sum(gross_profit) AS gross_profit,
  CAST(sum(total_units_sold) AS BIGINT) AS units
FROM daily_sales_summary WHERE transaction_date IS NOT NULL GROUP BY transaction_date
