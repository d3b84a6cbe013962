-- include: event_log_tables
-- Each mitigated run's figures beside its baseline's, unrounded.
, best AS (
  SELECT event_log, arg_max(stage_id, struct_pack(b := shuffle_read_bytes, s := -stage_id)) AS stage_id
  FROM profile WHERE task_count >= 2 AND shuffle_read_bytes > 0 GROUP BY event_log
), runs AS (
  SELECT DISTINCT ON (run_id) run_id, baseline_run_id, lower(trim(mode)) AS mode, event_log, write_wall_time_seconds
  FROM app_runs
), figures AS (
  SELECT r.run_id, r.baseline_run_id, r.mode, r.write_wall_time_seconds AS wall_time_s,
         p.max_ms AS max_task_ms, p.median_ms AS median_task_ms, p.max_to_median,
         p.shuffle_read_bytes::DOUBLE AS shuffle_read_bytes, p.spill_bytes::DOUBLE AS spill_bytes,
         p.stage_gc_share AS gc_share
  FROM runs r LEFT JOIN best b ON b.event_log = r.event_log
  LEFT JOIN profile p ON p.event_log = b.event_log AND p.stage_id = b.stage_id
), wide AS (
  SELECT f.run_id, f.baseline_run_id, f.mode, f.metric,
         CASE f.metric WHEN 'wall_time_s' THEN f.wall_time_s WHEN 'max_task_ms' THEN f.max_task_ms
           WHEN 'median_task_ms' THEN f.median_task_ms WHEN 'max_to_median' THEN f.max_to_median
           WHEN 'shuffle_read_bytes' THEN f.shuffle_read_bytes WHEN 'spill_bytes' THEN f.spill_bytes
           ELSE f.gc_share END AS value
  FROM (SELECT *, unnest(['wall_time_s', 'max_task_ms', 'median_task_ms', 'max_to_median',
                           'shuffle_read_bytes', 'spill_bytes', 'gc_share']) AS metric FROM figures) f
)
SELECT r.run_id, r.baseline_run_id, r.mode, r.metric, r.value AS run_value, b.value AS baseline_value,
       CASE WHEN r.value IS NOT NULL AND b.value IS NOT NULL AND b.value <> 0 THEN r.value / b.value END AS ratio
FROM wide r JOIN wide b ON b.run_id = r.baseline_run_id AND b.metric = r.metric
