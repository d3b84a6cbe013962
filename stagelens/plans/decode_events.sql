-- include: event_log_tables
-- Good lines of the three used event kinds.
SELECT event_log, line_number, kind FROM events
