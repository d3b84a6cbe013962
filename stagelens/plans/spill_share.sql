-- include: event_log_tables
-- Spilled bytes over input plus shuffle-read bytes.
SELECT event_log, stage_id, spill_bytes, input_bytes, shuffle_read_bytes, spill_share AS share FROM profile
