-- Per feed and calendar date: files landed in the date's feed folder and a status.
WITH feeds AS (SELECT unnest(['Transactions', 'Inventory', 'Product', 'Store']) AS feed),
days AS (SELECT CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE) AS file_date FROM landing_files),
f AS (
  SELECT TRY_CAST(regexp_extract(file_path, '^(\d{4}-\d{2}-\d{2})/([^/]+)/([^/]+)$', 1) AS DATE) AS file_date,
    regexp_extract(file_path, '^(\d{4}-\d{2}-\d{2})/([^/]+)/([^/]+)$', 2) AS feed,
    regexp_extract(file_path, '^(\d{4}-\d{2}-\d{2})/([^/]+)/([^/]+)$', 3) AS name, file_path, arrived_at
  FROM landing_files
),
g AS (
  SELECT feed, file_date, count(DISTINCT file_path) AS files, count(*) AS arrivals,
    count_if(arrived_at > file_date + INTERVAL 12 HOUR + INTERVAL 30 MINUTE) AS late_arrivals, min(name) AS name
  FROM f WHERE file_date IS NOT NULL GROUP BY feed, file_date
)
SELECT feeds.feed, days.file_date, coalesce(files, 0) AS files, coalesce(arrivals, 0) AS arrivals,
  coalesce(late_arrivals, 0) AS late_arrivals,
  CASE WHEN coalesce(files, 0) = 0 THEN 'MISSING'
       WHEN files = 1 AND name = feeds.feed || '_' || strftime(days.file_date, '%Y%m%d') || '.csv' THEN 'OK'
       WHEN files = 1 THEN 'MISNAMED' ELSE 'EXTRA' END AS status
FROM feeds CROSS JOIN days LEFT JOIN g ON g.feed = feeds.feed AND g.file_date = days.file_date
