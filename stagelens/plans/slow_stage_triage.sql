-- include: event_log_tables
-- Each log's stages by elapsed time, with the wait for the last task and the fired codes.
, spans AS (
  SELECT c.event_log, c.stage_id, n.launch,
         greatest(CASE WHEN coalesce(n.finish, 0) = 0 THEN n.launch ELSE n.finish END, n.launch) AS finish
  FROM chosen_tasks c JOIN task_numbers n ON n.event_log = c.event_log AND n.line_number = c.line_number
), walls AS (
  SELECT event_log, stage_id, min(launch) AS began, max(finish) AS ended,
         list_sort(list(finish), 'DESC') AS ends
  FROM spans GROUP BY event_log, stage_id
), log_walls AS (
  SELECT event_log, max(ended) - min(began) AS log_ms FROM walls GROUP BY event_log
)
SELECT w.event_log, w.stage_id,
       row_number() OVER (PARTITION BY w.event_log ORDER BY w.ended - w.began DESC, w.stage_id) AS position,
       s.name, w.ended - w.began AS wall_ms,
       CASE WHEN len(w.ends) > 1 THEN w.ends[1] - w.ends[2] ELSE 0 END AS last_task_wait_ms,
       CASE WHEN l.log_ms = 0 THEN 0.0 ELSE (w.ended - w.began) / l.log_ms END AS wall_share,
       coalesce(s.found, []) AS codes
FROM walls w JOIN log_walls l ON l.event_log = w.event_log
JOIN stage_codes s ON s.event_log = w.event_log AND s.stage_id = w.stage_id
