-- include: event_log_tables
-- One row per chosen stage with the codes fired at default thresholds.
SELECT event_log, stage_id, stage_attempt_id, name, status, task_count, coalesce(found, []) AS codes FROM stage_codes
