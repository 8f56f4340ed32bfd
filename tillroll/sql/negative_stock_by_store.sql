-- Per shop, stock rows with negative or missing on-hand quantity.
SELECT store_id, count(*) AS rows, count_if(onhand_qty < 0) AS negative_rows,
  count_if(onhand_qty IS NULL) AS null_onhand, count_if(onhand_qty < 0) / count(*) AS negative_share,
  min(onhand_qty) AS worst_onhand
FROM clean_inventory GROUP BY store_id
