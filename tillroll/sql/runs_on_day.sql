-- Run-log rows of the latest day with runs.
SELECT * FROM run_log WHERE CAST(run_timestamp AS DATE) = (SELECT max(CAST(run_timestamp AS DATE)) FROM run_log)
