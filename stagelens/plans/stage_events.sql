-- include: event_log_tables
-- Ids, name and status of every stage event.
SELECT event_log, line_number, kind, stage_id, stage_attempt_id, name, status FROM stage_events
