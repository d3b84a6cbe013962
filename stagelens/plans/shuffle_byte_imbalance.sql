-- include: event_log_tables
-- The largest task's share of shuffle bytes, and against an even split.
SELECT event_log, stage_id, byte_share AS share, byte_vs_uniform AS vs_uniform FROM profile
