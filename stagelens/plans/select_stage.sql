-- include: event_log_tables
-- Chosen attempts of stage 0.
SELECT event_log, stage_id, stage_attempt_id, name, status FROM chosen WHERE stage_id = 0
