-- include: event_log_tables
-- Per log: attempts, failed attempts, retried and lost stages, superseded task events.
, per_stage AS (
  SELECT u.event_log, u.stage_id, count(*) AS attempts, count(*) FILTER (WHERE u.status = 'failed') AS failed,
         bool_or(c.stage_id IS NOT NULL) AS kept
  FROM universe u LEFT JOIN chosen c ON c.event_log = u.event_log AND c.stage_id = u.stage_id
  GROUP BY u.event_log, u.stage_id
), task_rows AS (
  SELECT event_log, count(*) AS n FROM successful GROUP BY event_log
), kept_rows AS (
  SELECT event_log, count(*) AS n FROM latest GROUP BY event_log
)
SELECT p.event_log, sum(p.attempts)::BIGINT AS stage_attempts, sum(p.failed)::BIGINT AS failed_attempts,
       count(*) FILTER (WHERE p.attempts > 1)::BIGINT AS retried_stages,
       count(*) FILTER (WHERE NOT p.kept)::BIGINT AS lost_stages,
       (coalesce(any_value(t.n), 0) - coalesce(any_value(k.n), 0))::BIGINT AS superseded_task_events
FROM per_stage p LEFT JOIN task_rows t ON t.event_log = p.event_log LEFT JOIN kept_rows k ON k.event_log = p.event_log
GROUP BY p.event_log
