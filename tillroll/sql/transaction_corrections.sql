-- Transaction lines re-sent with changed values.
SELECT b.transaction_id, b.line_id,
  count(DISTINCT (b.channel_id, b.channel_desc, b.transaction_id, b.transaction_date, b.transaction_type, b.line_id, b.sku_id,
    b.store_id_origin, b.store_id_fullfilled, b.order_fulfillment_method, b.quantity_sold, b.current_msrp, b.unit_retail_price,
    b.discount_amount, b.unit_net_selling_price, b.total_extended_line_amount, b.unit_cost, b.total_cost, b.price_status,
    b.clearance_indicator, b.launch_date, b.launch_price, b.created_timestamp, b.updated_timestamp)) AS versions,
  count(DISTINCT b._loaded_at) AS loads, min(b._loaded_at) AS first_loaded_at, max(b._loaded_at) AS last_loaded_at,
  count(DISTINCT b.transaction_date) > 1 AS date_changed,
  count(DISTINCT coalesce(CAST(b.quantity_sold AS VARCHAR), 'null')) > 1 AS quantity_changed,
  any_value(c.transaction_date) AS final_date, any_value(c.quantity_sold) AS final_quantity
FROM bronze_transactions b
JOIN clean_transactions c ON c.transaction_id = b.transaction_id AND c.line_id = b.line_id
WHERE b.transaction_id IS NOT NULL AND b.line_id IS NOT NULL
GROUP BY b.transaction_id, b.line_id
HAVING versions > 1
