-- include: event_log_tables
-- Chosen-attempt tasks as exported for pruning by log and stage.
SELECT event_log, stage_id, stage_attempt_id, task_index, task_id, duration_ms, shuffle_read_bytes,
       shuffle_read_records
FROM chosen_tasks
