-- Segments of each rolling log in numeric order; a directory with none gives one null row.
WITH files AS (
  SELECT path,
         regexp_extract(path, '^(.*/eventlog_v2_[^/]*)/[^/]+$', 1) AS event_log,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM log_files
), rolling AS (
  SELECT * FROM files WHERE event_log <> ''
), segments AS (
  SELECT event_log, path,
         coalesce(TRY_CAST(nullif(regexp_extract(name, '^events_(\d+)_', 1), '') AS BIGINT), 0) AS segment_index,
         name
  FROM rolling WHERE starts_with(name, 'events_')
)
SELECT event_log, path, segment_index,
       row_number() OVER (PARTITION BY event_log ORDER BY segment_index, name)::INTEGER AS segment_order
FROM segments
UNION ALL
SELECT DISTINCT event_log, NULL, NULL::BIGINT, NULL::INTEGER FROM rolling r
WHERE NOT EXISTS (SELECT 1 FROM segments s WHERE s.event_log = r.event_log)
