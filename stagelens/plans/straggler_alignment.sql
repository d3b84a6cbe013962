-- include: event_log_tables
-- Whether the slowest task also holds the most shuffle bytes and records.
SELECT event_log, stage_id, slow.task_id AS slowest_task_id,
       slow.shuffle_read_bytes = max_bytes AND max_bytes > 0 AS bytes_aligned,
       slow.shuffle_read_records = max_records AND max_records > 0 AS records_aligned
FROM profile WHERE task_count >= 2
