-- include: event_log_tables
-- Every bad line with its verdict.
SELECT event_log, line_number, verdict FROM audit
