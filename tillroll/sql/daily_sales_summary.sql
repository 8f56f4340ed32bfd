-- Daily sales mart: gated lines joined to every shop with the same padded id.
SELECT t.transaction_date, t.store_id_origin AS store_id, s.store_name, s.city, s.region, s.country, s.store_type,
  count(DISTINCT t.transaction_id) AS total_transactions,
  CAST(sum(t.quantity_sold) AS BIGINT) AS total_units_sold,
  sum(t.total_extended_line_amount) AS total_revenue,
  sum(t.total_cost) AS total_cost,
  sum(t.total_extended_line_amount) - sum(t.total_cost) AS gross_profit,
  sum(t.discount_amount) AS total_discount,
  avg(t.unit_net_selling_price) AS avg_selling_price
FROM clean_transactions t
LEFT JOIN (SELECT * FROM clean_store WHERE store_id IS NOT NULL) s
  ON lpad(t.store_id_origin, 3, '0') = lpad(CAST(s.store_id AS VARCHAR), 3, '0')
WHERE t.dq_transaction_id = 'PASS' AND t.dq_quantity = 'PASS' AND t.dq_amount = 'PASS'
GROUP BY ALL
