-- include: event_log_tables
-- Each stage's chosen attempt, status, task count and codes.
SELECT event_log, stage_id, stage_attempt_id, status, task_count, coalesce(found, []) AS codes FROM stage_codes
