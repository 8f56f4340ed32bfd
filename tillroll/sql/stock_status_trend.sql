-- Stock status counts per stock date.
SELECT inventory_date, count(*) AS rows, count_if(stock_status = 'OUT OF STOCK') AS out_of_stock,
  count_if(stock_status = 'LOW STOCK') AS low_stock, count_if(stock_status = 'IN STOCK') AS in_stock,
  100.0 * count_if(stock_status = 'OUT OF STOCK') / count(*) AS out_of_stock_pct
FROM inventory_health GROUP BY inventory_date
