-- include: event_log_tables
-- Per log, the stage with the most shuffle-read bytes among stages of two or more tasks.
, best AS (
  SELECT event_log, arg_max(stage_id, struct_pack(b := shuffle_read_bytes, s := -stage_id)) AS stage_id
  FROM profile WHERE task_count >= 2 AND shuffle_read_bytes > 0 GROUP BY event_log
)
SELECT p.event_log, p.stage_id, c.status, p.task_count, p.shuffle_read_bytes
FROM best b JOIN profile p ON p.event_log = b.event_log AND p.stage_id = b.stage_id
JOIN chosen c ON c.event_log = p.event_log AND c.stage_id = p.stage_id
