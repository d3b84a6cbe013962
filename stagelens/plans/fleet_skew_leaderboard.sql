-- include: event_log_tables
-- The 20 most imbalanced stages firing DATA_SKEW.
SELECT row_number() OVER (ORDER BY greatest(p.byte_vs_uniform, p.record_vs_uniform) DESC, p.event_log, p.stage_id)::INTEGER
         AS position,
       p.event_log, p.stage_id, greatest(p.byte_vs_uniform, p.record_vs_uniform) AS imbalance, p.max_to_median,
       p.task_count
FROM profile p JOIN fired f ON f.event_log = p.event_log AND f.stage_id = p.stage_id
WHERE f.data_skew
ORDER BY position LIMIT 20
