-- include: event_log_tables
-- Task count and exact sums per chosen stage.
SELECT event_log, stage_id, task_count, shuffle_read_bytes, shuffle_read_records, input_bytes,
       executor_run_time_ms, jvm_gc_time_ms, spill_bytes
FROM profile
