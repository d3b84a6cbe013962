-- include: event_log_tables
-- Median, p95, maximum and max-to-median task duration per stage.
SELECT event_log, stage_id, task_count, median_ms, p95_ms, max_ms, max_to_median FROM profile
