-- Rows per store status and perimeter value.
SELECT 'store_status' AS column_name, store_status AS value, count(*) AS rows FROM clean_store GROUP BY store_status
UNION ALL
SELECT 'perimeter', perimeter, count(*) FROM clean_store GROUP BY perimeter
