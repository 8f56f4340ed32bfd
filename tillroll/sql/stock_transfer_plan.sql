-- Stock moves per SKU: spare and needed units queue by shop, and each stretch where a giver's and a taker's units overlap is a move.
WITH daily AS (
  SELECT sku_id, store_id, inventory_date, sum(onhand_qty) AS onhand FROM clean_inventory
  WHERE sku_id IS NOT NULL AND store_id IS NOT NULL AND inventory_date IS NOT NULL AND onhand_qty IS NOT NULL GROUP BY ALL
),
stock AS (SELECT sku_id, store_id, arg_max(onhand, inventory_date) AS stock FROM daily GROUP BY ALL),
sales AS (
  SELECT sku_id, TRY_CAST(store_id_fullfilled AS BIGINT) AS store_id, sum(quantity_sold) AS sold FROM clean_transactions
  WHERE regexp_full_match(store_id_fullfilled, '[0-9]+')
    AND transaction_date BETWEEN (SELECT max(inventory_date) FROM daily) - INTERVAL 27 DAY AND (SELECT max(inventory_date) FROM daily)
  GROUP BY ALL
),
shops AS (SELECT sku_id, store_id, stock, coalesce(sold, 0) AS sold FROM stock LEFT JOIN sales USING (sku_id, store_id)),
spare AS (
  SELECT *, sum(units) OVER (PARTITION BY sku_id ORDER BY units DESC, store_id ROWS UNBOUNDED PRECEDING) AS until
  FROM (SELECT sku_id, store_id, stock - greatest(sold, 5) AS units FROM shops) WHERE units > 0
),
needed AS (
  SELECT *, sum(units) OVER (PARTITION BY sku_id ORDER BY units DESC, store_id ROWS UNBOUNDED PRECEDING) AS until
  FROM (SELECT sku_id, store_id, sold - stock AS units FROM shops WHERE sold > 0) WHERE units > 0
)
SELECT s.sku_id, s.store_id AS from_store, n.store_id AS to_store,
  CAST(least(s.until, n.until) - greatest(s.until - s.units, n.until - n.units) AS BIGINT) AS units
FROM spare s JOIN needed n ON s.sku_id = n.sku_id AND s.until - s.units < n.until AND n.until - n.units < s.until
