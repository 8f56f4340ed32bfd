-- Ten brands with the most units.
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, brand ASC NULLS LAST) AS INTEGER) AS rank, brand, units, revenue
FROM (SELECT brand, CAST(sum(total_units_sold) AS BIGINT) AS units, sum(total_revenue) AS revenue
      FROM product_sales_performance GROUP BY brand)
ORDER BY rank LIMIT 10
