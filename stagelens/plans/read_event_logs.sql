-- include: event_log_tables
-- All lines of readable logs with global line numbers.
SELECT event_log, line_number, path, line FROM lines
