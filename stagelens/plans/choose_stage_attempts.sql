-- include: event_log_tables
-- The attempt each stage's diagnosis uses.
SELECT event_log, stage_id, stage_attempt_id, name, status, task_count FROM chosen
