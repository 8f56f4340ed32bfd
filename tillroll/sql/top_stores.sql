-- Ten shops with the highest revenue.
SELECT CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, store_id ASC NULLS LAST, store_name ASC NULLS LAST) AS INTEGER) AS rank,
  store_id, store_name, revenue, units
FROM (SELECT store_id, store_name, sum(total_revenue) AS revenue, CAST(sum(total_units_sold) AS BIGINT) AS units
      FROM daily_sales_summary GROUP BY store_id, store_name)
ORDER BY rank LIMIT 10
