-- Per normalised mode: distinct runs, timed runs, and mean and maximum wall time of the timed ones.
WITH runs AS (
  SELECT DISTINCT ON (run_id) run_id, lower(trim(mode)) AS mode, write_wall_time_seconds AS wall
  FROM app_runs
)
SELECT mode, count(*)::BIGINT AS runs, count(wall)::BIGINT AS timed_runs,
       avg(wall) AS mean_wall_s, max(wall) AS max_wall_s
FROM runs GROUP BY mode
