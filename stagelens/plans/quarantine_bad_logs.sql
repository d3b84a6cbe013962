-- include: event_log_tables
-- Logs rejected or partly skipped, with reason and offending line.
SELECT event_log, reason, line_number FROM quarantine
