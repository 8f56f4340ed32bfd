-- Padded shop ids shared by two or more shops and the lines that reach them.
WITH s AS (SELECT lpad(CAST(store_id AS VARCHAR), 3, '0') AS padded_id, store_id FROM clean_store WHERE store_id IS NOT NULL),
g AS (SELECT padded_id, list_sort(list(DISTINCT store_id)) AS store_ids FROM s GROUP BY padded_id HAVING count(DISTINCT store_id) >= 2)
SELECT padded_id, store_ids,
  (SELECT count(*) FROM clean_transactions t WHERE lpad(t.store_id_origin, 3, '0') = g.padded_id) AS lines
FROM g
