-- Silver inventory without the job clock: the latest-loaded row per (channel_id, sku_id, store_id, inventory_date),
-- ties broken by source file and then every other column, NULL lowest.
WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY channel_id, sku_id, store_id, inventory_date
    ORDER BY _loaded_at DESC NULLS LAST, _source_file DESC NULLS LAST, channel_desc DESC NULLS LAST, onhand_qty DESC NULLS LAST, intransit_qty DESC NULLS LAST, onorder_qty DESC NULLS LAST, receipts_qty DESC NULLS LAST, drop_ship_qty DESC NULLS LAST
  ) AS rn
  FROM bronze_inventory
)
SELECT
  channel_id,
  channel_desc,
  sku_id,
  store_id,
  inventory_date,
  onhand_qty,
  intransit_qty,
  onorder_qty,
  receipts_qty,
  drop_ship_qty,
  _source_file,
  _loaded_at,
  CASE WHEN sku_id IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_sku_id,
  CASE WHEN store_id IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_store_id,
  CASE WHEN inventory_date IS NULL THEN 'FAIL' ELSE 'PASS' END AS dq_inventory_date,
  CASE WHEN onhand_qty < 0 THEN 'FAIL' ELSE 'PASS' END AS dq_onhand_qty
FROM ranked WHERE rn = 1
