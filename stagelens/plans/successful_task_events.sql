-- include: event_log_tables
-- Successful task-end events with valid ids.
SELECT event_log, line_number, stage_id, stage_attempt_id, task_id, task_index, attempt FROM successful
