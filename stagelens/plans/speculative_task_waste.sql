-- include: event_log_tables
-- Per stage, the task time of attempts that another attempt of the same task made useless.
, task_attempts AS (
  SELECT t.*, coalesce(json_extract_string(e.line, '$."Task Info".Speculative') = 'true', false) AS speculative,
         greatest(CASE WHEN coalesce(t.finish, 0) = 0 THEN t.launch ELSE t.finish END - t.launch, 0) AS duration_ms
  FROM task_outcomes t JOIN events e ON e.event_log = t.event_log AND e.line_number = t.line_number
  WHERE t.stage_id >= 0 AND t.task_id >= 0 AND t.task_index >= 0
  QUALIFY row_number() OVER (PARTITION BY t.event_log, t.stage_id, t.stage_attempt_id, t.task_index, t.task_id
                             ORDER BY t.line_number DESC) = 1
), judged AS (
  SELECT a.event_log, a.stage_id, a.duration_ms, a.speculative,
         l.task_id IS NULL AND (a.speculative OR a.killed OR a.outcome = 'success')
           AND count(*) OVER (PARTITION BY a.event_log, a.stage_id, a.stage_attempt_id, a.task_index) > 1 AS wasted
  FROM task_attempts a LEFT JOIN latest l
    ON l.event_log = a.event_log AND l.stage_id = a.stage_id AND l.stage_attempt_id = a.stage_attempt_id
   AND l.task_index = a.task_index AND l.task_id = a.task_id
)
SELECT event_log, stage_id, count(*) AS attempts, sum(duration_ms)::BIGINT AS task_ms,
       count(*) FILTER (WHERE wasted) AS wasted_attempts,
       coalesce(sum(duration_ms) FILTER (WHERE wasted), 0)::BIGINT AS wasted_ms,
       coalesce(sum(duration_ms) FILTER (WHERE wasted AND speculative), 0)::BIGINT AS speculative_ms,
       CASE WHEN sum(duration_ms) = 0 THEN 0.0
            ELSE coalesce(sum(duration_ms) FILTER (WHERE wasted), 0)::DOUBLE / sum(duration_ms)::DOUBLE END AS wasted_share
FROM judged GROUP BY event_log, stage_id
