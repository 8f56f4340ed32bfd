-- Alert subject and body for every day on which no load succeeded.
SELECT d.run_date, 'Retail daily load FAILED - ' || strftime(d.run_date, '%Y-%m-%d') AS subject,
  'Both the 12:30 primary run and the 16:00 fallback run failed to load new data today.' || chr(10) || chr(10)
  || 'Details from the run log:' || chr(10) || chr(10)
  || coalesce((SELECT string_agg('Run type: ' || r.run_type || ' | Status: ' || r.status || ' | Error: '
        || coalesce(r.error_message, 'No new files found') || ' | Time: ' || strftime(r.run_timestamp, '%Y-%m-%d %H:%M:%S.%f'),
        chr(10) ORDER BY r.run_timestamp, r.run_id)
      FROM run_log r WHERE CAST(r.run_timestamp AS DATE) = d.run_date), '')
  || chr(10) || chr(10) || 'Please check the landing area for missing files, or query the run log for full error details.' AS body
FROM run_decisions d WHERE d.needs_alert
