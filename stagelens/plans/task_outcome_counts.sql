-- include: event_log_tables
-- Task-end events per stage attempt by outcome.
SELECT event_log, stage_id, stage_attempt_id,
       count(*) FILTER (WHERE outcome = 'success')::BIGINT AS success,
       count(*) FILTER (WHERE outcome = 'failed')::BIGINT AS failed,
       count(*) FILTER (WHERE outcome = 'killed')::BIGINT AS killed,
       count(*) FILTER (WHERE outcome = 'other')::BIGINT AS other
FROM task_outcomes GROUP BY event_log, stage_id, stage_attempt_id
