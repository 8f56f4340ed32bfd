-- Stock shares on the latest stock date.
WITH d AS (SELECT max(inventory_date) AS d FROM inventory_health)
SELECT (SELECT d FROM d) AS inventory_date, count(*) AS rows,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if(stock_status = 'OUT OF STOCK') / count(*) END AS out_of_stock_pct,
  CASE WHEN count(*) = 0 THEN NULL ELSE 100.0 * count_if(stock_status = 'LOW STOCK') / count(*) END AS low_stock_pct
FROM inventory_health WHERE inventory_date = (SELECT d FROM d)
