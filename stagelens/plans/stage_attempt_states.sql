-- include: event_log_tables
-- Status and name of every stage attempt seen in stage events.
SELECT event_log, stage_id, stage_attempt_id, name, status FROM states
