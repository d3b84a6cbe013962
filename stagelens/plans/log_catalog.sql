-- include: event_log_tables
-- Every log with layout, codec, progress flag, segment and line counts, and acceptance.
, line_counts AS (
  SELECT c.event_log, count(*) AS lines FROM log_lines x JOIN catalog c ON c.path = x.path
  WHERE c.is_segment GROUP BY c.event_log
)
SELECT l.event_log, l.layout, l.codec, l.in_progress, l.segments::BIGINT AS segments,
       coalesce(n.lines, 0)::BIGINT AS lines,
       l.event_log NOT IN (SELECT event_log FROM rejected) AS accepted
FROM layouts l LEFT JOIN line_counts n ON n.event_log = l.event_log
