-- include: event_log_tables
-- Stages whose spill share reaches 0.10 at default thresholds.
SELECT event_log, stage_id, spill_bytes, input_bytes, shuffle_read_bytes, spill_share
FROM profile WHERE task_count >= 2 AND spill_bytes > 0 AND spill_share >= 0.1
