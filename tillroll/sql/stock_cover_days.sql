-- Days of stock left per shop and SKU on the latest stock date at the 28-day selling rate.
WITH d AS (SELECT max(inventory_date) AS d FROM inventory_health),
s AS (SELECT store_id, sku_id, sum(onhand_qty) AS onhand_qty FROM inventory_health
      WHERE inventory_date = (SELECT d FROM d) GROUP BY store_id, sku_id),
t AS (SELECT lpad(store_id_origin, 3, '0') AS pad, sku_id, sum(quantity_sold) AS units_sold FROM clean_transactions
      WHERE dq_transaction_id = 'PASS' AND dq_quantity = 'PASS' AND dq_amount = 'PASS' AND sku_id IS NOT NULL
        AND transaction_date BETWEEN (SELECT d FROM d) - INTERVAL 27 DAY AND (SELECT d FROM d)
      GROUP BY 1, 2)
SELECT s.store_id, s.sku_id, CAST(s.onhand_qty AS BIGINT) AS onhand_qty, CAST(t.units_sold AS BIGINT) AS units_sold,
  t.units_sold / 28.0 AS avg_daily_units,
  CASE WHEN t.units_sold IS NULL OR t.units_sold = 0 THEN NULL ELSE s.onhand_qty / (t.units_sold / 28.0) END AS cover_days
FROM s LEFT JOIN t ON t.pad = lpad(CAST(s.store_id AS VARCHAR), 3, '0') AND t.sku_id = s.sku_id
