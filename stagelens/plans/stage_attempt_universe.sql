-- include: event_log_tables
-- Every stage attempt from stage events or surviving tasks.
SELECT event_log, stage_id, stage_attempt_id, name, status, task_count FROM universe
