-- include: event_log_tables
-- The longest task per stage, the lowest task id winning ties.
SELECT event_log, stage_id, slow.task_id, slow.task_index, slow.duration_ms, slow.executor_run_time_ms,
       slow.jvm_gc_time_ms, slow.shuffle_read_bytes, slow.shuffle_read_records
FROM profile
