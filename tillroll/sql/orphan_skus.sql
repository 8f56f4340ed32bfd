-- SKUs sold but absent from the catalogue.
SELECT sku_id, count(*) AS lines, CAST(sum(quantity_sold) AS BIGINT) AS units,
  min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date
FROM clean_transactions
WHERE sku_id IS NOT NULL AND sku_id NOT IN (SELECT sku_id FROM clean_product WHERE sku_id IS NOT NULL)
GROUP BY sku_id
