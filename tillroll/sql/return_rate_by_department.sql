-- Monthly units sold and returned and the return rate per division and department.
SELECT CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, p.division_desc, p.department_desc,
  CAST(sum(CASE WHEN t.quantity_sold > 0 THEN t.quantity_sold ELSE 0 END) AS BIGINT) AS sold_units,
  CAST(sum(CASE WHEN t.quantity_sold < 0 THEN -t.quantity_sold ELSE 0 END) AS BIGINT) AS returned_units,
  CASE WHEN sum(CASE WHEN t.quantity_sold > 0 THEN t.quantity_sold ELSE 0 END) = 0 THEN NULL
       ELSE sum(CASE WHEN t.quantity_sold < 0 THEN -t.quantity_sold ELSE 0 END)
            / sum(CASE WHEN t.quantity_sold > 0 THEN t.quantity_sold ELSE 0 END) END AS return_rate
FROM clean_transactions t
LEFT JOIN (SELECT * FROM clean_product WHERE sku_id IS NOT NULL) p ON t.sku_id = p.sku_id
WHERE t.dq_transaction_id = 'PASS'
GROUP BY ALL
