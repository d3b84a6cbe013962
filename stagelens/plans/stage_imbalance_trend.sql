-- include: event_log_tables
-- Each application's stages from run to run, with the figures of the run before.
, starts AS (
  SELECT event_log, json_extract_string(line, '$."App Name"') AS app_name,
         TRY_CAST(json_extract_string(line, '$.Timestamp') AS BIGINT) AS started_ms
  FROM kinds WHERE kind = 'SparkListenerApplicationStart'
  QUALIFY row_number() OVER (PARTITION BY event_log ORDER BY line_number) = 1
), figures AS (
  SELECT p.event_log, c.name AS stage_name, count(*) AS stages,
         max(greatest(p.byte_vs_uniform, p.record_vs_uniform)) AS imbalance,
         max(p.max_to_median) AS max_to_median, bool_or(f.data_skew) AS data_skew
  FROM profile p JOIN chosen c ON c.event_log = p.event_log AND c.stage_id = p.stage_id
  JOIN fired f ON f.event_log = p.event_log AND f.stage_id = p.stage_id
  GROUP BY p.event_log, c.name
)
SELECT s.app_name, f.stage_name, f.event_log, make_timestamp(s.started_ms * 1000) AS started_at,
       row_number() OVER runs AS run, f.stages, f.imbalance, f.max_to_median, f.data_skew,
       lag(f.imbalance) OVER runs AS previous_imbalance, lag(f.max_to_median) OVER runs AS previous_max_to_median
FROM figures f JOIN starts s ON s.event_log = f.event_log
WHERE s.app_name IS NOT NULL AND s.started_ms IS NOT NULL
WINDOW runs AS (PARTITION BY s.app_name, f.stage_name ORDER BY s.started_ms, f.event_log)
