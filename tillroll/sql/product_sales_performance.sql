-- Product sales mart: lines passing the id and quantity gates, left-joined to the catalogue.
SELECT t.transaction_date, t.sku_id, p.style_desc, p.division_desc, p.department_desc, p.class_desc,
  p.brand, p.product_status, p.color_desc, p.size,
  count(DISTINCT t.transaction_id) AS total_transactions,
  CAST(sum(t.quantity_sold) AS BIGINT) AS total_units_sold,
  sum(t.total_extended_line_amount) AS total_revenue,
  sum(t.total_cost) AS total_cost,
  sum(t.total_extended_line_amount) - sum(t.total_cost) AS gross_profit,
  sum(t.discount_amount) AS total_discount,
  avg(t.discount_amount) AS avg_discount
FROM clean_transactions t
LEFT JOIN (SELECT * FROM clean_product WHERE sku_id IS NOT NULL) p ON t.sku_id = p.sku_id
WHERE t.dq_transaction_id = 'PASS' AND t.dq_quantity = 'PASS'
GROUP BY ALL
