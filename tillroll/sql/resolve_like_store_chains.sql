-- Each shop's anchor shop, following comparable-shop pointers until a shop points nowhere.
WITH RECURSIVE shops AS (SELECT DISTINCT store_id, like_store_id FROM clean_store WHERE store_id IS NOT NULL),
edge AS (
  SELECT a.store_id AS node, min(b.store_id) AS nxt FROM shops a
  JOIN shops b ON lpad(a.like_store_id, 3, '0') = lpad(CAST(b.store_id AS VARCHAR), 3, '0')
  WHERE a.like_store_id IS NOT NULL GROUP BY a.store_id
),
walk AS (
  SELECT store_id AS start, store_id AS cur, 0 AS hops FROM shops
  UNION ALL
  SELECT w.start, e.nxt, w.hops + 1 FROM walk w JOIN edge e ON e.node = w.cur
  WHERE w.hops < (SELECT count(*) FROM shops)
),
ends AS (
  SELECT start, max(hops) AS h FROM walk GROUP BY start
)
SELECT e.start AS store_id,
  CASE WHEN e.h < (SELECT count(*) FROM shops) THEN w.cur END AS root_store_id,
  CASE WHEN e.h < (SELECT count(*) FROM shops) THEN CAST(e.h AS INTEGER) END AS hops,
  e.h >= (SELECT count(*) FROM shops) AS cycle
FROM ends e JOIN walk w ON w.start = e.start AND w.hops = e.h
