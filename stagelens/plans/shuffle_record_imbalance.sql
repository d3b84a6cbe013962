-- include: event_log_tables
-- The largest task's share of shuffle records, and against an even split.
SELECT event_log, stage_id, record_share AS share, record_vs_uniform AS vs_uniform FROM profile
