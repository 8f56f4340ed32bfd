-- Monthly margin per division and department.
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, division_desc, department_desc,
  sum(total_revenue) AS revenue, sum(total_cost) AS cost, sum(gross_profit) AS gross_profit,
  CAST(sum(total_units_sold) AS BIGINT) AS units,
  CASE WHEN sum(total_revenue) = 0 OR sum(total_revenue) IS NULL THEN NULL
       ELSE 100 * sum(gross_profit) / sum(total_revenue) END AS margin_pct
FROM product_sales_performance GROUP BY ALL
