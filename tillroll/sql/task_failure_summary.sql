-- Per task: executions by state, failure rate and run times of finished executions.
SELECT name, count(*) AS executions, count_if(state = 'SUCCEEDED') AS succeeded, count_if(state = 'FAILED') AS failed,
  count_if(state = 'SKIPPED') AS skipped, count_if(state = 'EXECUTING') AS running,
  CASE WHEN count_if(state = 'SUCCEEDED') + count_if(state = 'FAILED') = 0 THEN NULL
       ELSE count_if(state = 'FAILED') / (count_if(state = 'SUCCEEDED') + count_if(state = 'FAILED')) END AS failure_rate,
  avg(epoch_us(completed_time) - epoch_us(scheduled_time)) / 1e6 AS mean_duration_sec,
  max(epoch_us(completed_time) - epoch_us(scheduled_time)) / 1e6 AS max_duration_sec
FROM task_history GROUP BY name
