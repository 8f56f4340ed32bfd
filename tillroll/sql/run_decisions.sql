-- Per calendar day of the run log: runs, successes and the recovery decisions.
WITH days AS (
  SELECT CAST(unnest(generate_series(min(CAST(run_timestamp AS DATE)), max(CAST(run_timestamp AS DATE)), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM run_log
), per_day AS (
  SELECT CAST(run_timestamp AS DATE) AS run_date, count(*) AS runs,
    count_if(run_type = 'PRIMARY' AND status = 'SUCCESS') AS p,
    count_if(run_type = 'FALLBACK' AND status = 'SUCCESS') AS f,
    count_if(status = 'SUCCESS') AS s
  FROM run_log GROUP BY 1
)
SELECT d.run_date, coalesce(runs, 0) AS runs, coalesce(p, 0) > 0 AS primary_success,
  coalesce(f, 0) > 0 AS fallback_success, coalesce(p, 0) = 0 AS needs_fallback,
  coalesce(f, 0) > 0 AS needs_rebuild, coalesce(s, 0) = 0 AS needs_alert
FROM days d LEFT JOIN per_day USING (run_date)
