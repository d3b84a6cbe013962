-- include: event_log_tables
-- The analyzer's rows for stage 0.
SELECT event_log, stage_id, stage_attempt_id, name, status, task_count, coalesce(found, []) AS codes
FROM stage_codes WHERE stage_id = 0
