-- include: event_log_tables
-- Per stage and host, the successful task attempts' time, reads and GC, and the failed attempts.
, task_attempts AS (
  SELECT t.*, json_extract_string(e.line, '$."Task Info".Host') AS host, t.outcome = 'success' AS ok,
         greatest(CASE WHEN coalesce(t.finish, 0) = 0 THEN t.launch ELSE t.finish END - t.launch, 0) AS duration_ms
  FROM task_outcomes t JOIN events e ON e.event_log = t.event_log AND e.line_number = t.line_number
  WHERE t.stage_id >= 0 AND t.task_id >= 0 AND t.task_index >= 0
  QUALIFY row_number() OVER (PARTITION BY t.event_log, t.stage_id, t.stage_attempt_id, t.task_index, t.task_id
                             ORDER BY t.line_number DESC) = 1
)
SELECT event_log, stage_id, host, count(*) FILTER (WHERE ok) AS tasks,
       coalesce(sum(duration_ms) FILTER (WHERE ok), 0)::BIGINT AS task_ms,
       median(duration_ms) FILTER (WHERE ok) AS median_task_ms,
       coalesce(sum(executor_run_time_ms) FILTER (WHERE ok), 0)::BIGINT AS executor_run_time_ms,
       coalesce(sum(jvm_gc_time_ms) FILTER (WHERE ok), 0)::BIGINT AS jvm_gc_time_ms,
       coalesce(sum(shuffle_read_bytes) FILTER (WHERE ok), 0)::BIGINT AS shuffle_read_bytes,
       coalesce(sum(shuffle_read_records) FILTER (WHERE ok), 0)::BIGINT AS shuffle_read_records,
       count(*) FILTER (WHERE failed AND NOT killed) AS failed_tasks,
       coalesce(sum(duration_ms) FILTER (WHERE failed AND NOT killed), 0)::BIGINT AS failed_ms
FROM task_attempts GROUP BY event_log, stage_id, host
