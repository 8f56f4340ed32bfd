-- Executions of the inventory merge task scheduled within four hours of the latest scheduled time.
SELECT name, state, scheduled_time, completed_time,
  CASE WHEN completed_time IS NOT NULL
       THEN epoch(date_trunc('second', completed_time)) - epoch(date_trunc('second', scheduled_time)) END::BIGINT AS duration_sec,
  error_message
FROM task_history
WHERE name = 'silver_inventory'
  AND scheduled_time >= (SELECT max(scheduled_time) FROM task_history) - INTERVAL 4 HOUR
