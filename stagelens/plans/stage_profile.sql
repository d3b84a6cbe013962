-- include: event_log_tables
-- One wide row of unrounded figures per chosen stage.
SELECT event_log, stage_id, task_count, shuffle_read_bytes, shuffle_read_records, input_bytes,
       executor_run_time_ms, jvm_gc_time_ms, spill_bytes, median_ms, p95_ms, max_ms, max_to_median,
       byte_share, byte_vs_uniform, record_share, record_vs_uniform, spill_share, stage_gc_share,
       slowest_task_gc_share, worst_task_gc_share
FROM profile
