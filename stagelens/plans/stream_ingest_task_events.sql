-- include: event_log_tables
-- Latest successful task per task key.
SELECT event_log, stage_id, stage_attempt_id, task_index, task_id, attempt, duration_ms, shuffle_read_bytes,
       shuffle_read_records
FROM latest
