-- include: event_log_tables
-- The ten metrics of each successful task event.
SELECT event_log, line_number, duration_ms, executor_run_time_ms, jvm_gc_time_ms, shuffle_read_bytes,
       shuffle_read_records, shuffle_write_bytes, spill_memory_bytes, spill_disk_bytes, input_bytes, input_records
FROM successful
