-- Every file that holds events, with its codec (last suffix, any case) and whether it can be read.
WITH files AS (
  SELECT path,
         regexp_extract(path, '^(.*/eventlog_v2_[^/]*)/[^/]+$', 1) AS dir,
         regexp_extract(path, '([^/]*)$', 1) AS name
  FROM log_files
), classified AS (
  SELECT path, name,
         CASE lower(regexp_extract(name, '\.([^.]*)$', 1))
           WHEN 'gz' THEN 'gz' WHEN 'zstd' THEN 'zstd' WHEN 'zst' THEN 'zstd'
           WHEN 'lz4' THEN 'lz4' WHEN 'snappy' THEN 'snappy' ELSE 'plain' END AS codec,
         dir = '' OR starts_with(name, 'events_') AS holds_events
  FROM files
)
SELECT path, codec, codec NOT IN ('lz4', 'snappy') AS supported
FROM classified WHERE holds_events
