-- Like-for-like shops: revenue of the latest 28 days against the same days a year earlier.
WITH b AS (SELECT max(transaction_date) AS d2 FROM daily_sales_summary),
p AS (SELECT CAST(d2 - INTERVAL 27 DAY AS DATE) AS d1, d2 FROM b),
q AS (SELECT d1, d2, CAST(d1 - INTERVAL 1 YEAR AS DATE) AS p1, CAST(d2 - INTERVAL 1 YEAR AS DATE) AS p2 FROM p),
m AS (SELECT lpad(store_id, 3, '0') AS pad, transaction_date AS d, total_revenue FROM daily_sales_summary
      WHERE store_id IS NOT NULL AND transaction_date IS NOT NULL),
r AS (
  SELECT s.store_id, s.store_name,
    (SELECT sum(total_revenue) FROM m, q WHERE m.pad = lpad(CAST(s.store_id AS VARCHAR), 3, '0') AND m.d BETWEEN q.d1 AND q.d2) AS revenue_current,
    (SELECT sum(total_revenue) FROM m, q WHERE m.pad = lpad(CAST(s.store_id AS VARCHAR), 3, '0') AND m.d BETWEEN q.p1 AND q.p2) AS revenue_prior
  FROM clean_store s WHERE s.perimeter = 'LFL'
)
SELECT store_id, store_name, revenue_current, revenue_prior,
  CASE WHEN revenue_prior IS NULL OR revenue_prior = 0 THEN NULL
       ELSE 100 * (revenue_current - revenue_prior) / revenue_prior END AS growth_pct
FROM r
