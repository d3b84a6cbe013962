-- include: event_log_tables
-- Surviving tasks of each stage's chosen attempt.
SELECT event_log, stage_id, stage_attempt_id, task_index, task_id, attempt, duration_ms, executor_run_time_ms,
       jvm_gc_time_ms, shuffle_read_bytes, shuffle_read_records, shuffle_write_bytes, spill_memory_bytes,
       spill_disk_bytes, input_bytes, input_records
FROM chosen_tasks
