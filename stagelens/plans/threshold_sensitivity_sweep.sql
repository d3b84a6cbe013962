-- include: event_log_tables
-- Stages flagged by each rule over the default grid of thresholds.
, m_values AS (SELECT unnest([2.0, 2.5, 3.0, 4.0, 5.0]) AS m
), mv AS (SELECT m, unnest([2.0, 2.5, 3.0, 5.0]) AS v FROM m_values
), mvs AS (SELECT m, v, unnest([0.05, 0.1, 0.2]) AS s FROM mv
), grid AS (SELECT m, v, s, unnest([0.1, 0.2, 0.3]) AS g FROM mvs
)
SELECT m::DOUBLE AS max_to_median, v::DOUBLE AS vs_uniform, s::DOUBLE AS spill_share, g::DOUBLE AS gc_share,
       (SELECT count(*) FROM profile p WHERE p.task_count >= 2
          AND (p.shuffle_read_bytes > 0 OR p.shuffle_read_records > 0)
          AND p.max_to_median >= m AND (p.byte_vs_uniform >= v OR p.record_vs_uniform >= v))::BIGINT AS data_skew,
       (SELECT count(*) FROM profile p WHERE p.task_count >= 2 AND p.spill_bytes > 0
          AND p.spill_share >= s)::BIGINT AS spill_pressure,
       (SELECT count(*) FROM profile p WHERE p.task_count >= 2
          AND p.slowest_task_gc_share >= g)::BIGINT AS gc_pressure
FROM grid
