-- Key groups with more than one Bronze row.
SELECT 'transactions' AS table_name,
  coalesce(transaction_id, 'NULL') || '|' || coalesce(CAST(line_id AS VARCHAR), 'NULL') AS key_text,
  count(*) AS rows, count(DISTINCT _loaded_at) AS loads,
  count(DISTINCT (channel_id, channel_desc, transaction_id, transaction_date, transaction_type, line_id, sku_id,
    store_id_origin, store_id_fullfilled, order_fulfillment_method, quantity_sold, current_msrp, unit_retail_price,
    discount_amount, unit_net_selling_price, total_extended_line_amount, unit_cost, total_cost, price_status,
    clearance_indicator, launch_date, launch_price, created_timestamp, updated_timestamp, _source_file, _loaded_at)) = 1 AS identical
FROM bronze_transactions GROUP BY transaction_id, line_id HAVING count(*) > 1
UNION ALL
SELECT 'inventory',
  coalesce(channel_id, 'NULL') || '|' || coalesce(sku_id, 'NULL') || '|' || coalesce(CAST(store_id AS VARCHAR), 'NULL')
    || '|' || coalesce(CAST(inventory_date AS VARCHAR), 'NULL'),
  count(*), count(DISTINCT _loaded_at),
  count(DISTINCT (channel_id, channel_desc, sku_id, store_id, inventory_date, onhand_qty, intransit_qty, onorder_qty,
    receipts_qty, drop_ship_qty, _source_file, _loaded_at)) = 1
FROM bronze_inventory GROUP BY channel_id, sku_id, store_id, inventory_date HAVING count(*) > 1
UNION ALL
SELECT 'product', coalesce(sku_id, 'NULL'), count(*), count(DISTINCT _loaded_at),
  count(DISTINCT bronze_product) = 1
FROM bronze_product GROUP BY sku_id HAVING count(*) > 1
UNION ALL
SELECT 'store', coalesce(CAST(store_id AS VARCHAR), 'NULL'), count(*), count(DISTINCT _loaded_at),
  count(DISTINCT bronze_store) = 1
FROM bronze_store GROUP BY store_id HAVING count(*) > 1
