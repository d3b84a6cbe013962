-- include: event_log_tables
-- Per log: chosen and diagnosable stages, and stages firing each rule.
SELECT event_log, count(*)::BIGINT AS stages, count(*) FILTER (WHERE task_count >= 2)::BIGINT AS diagnosable,
       count(*) FILTER (WHERE list_contains(found, 'DATA_SKEW'))::BIGINT AS data_skew,
       count(*) FILTER (WHERE list_contains(found, 'SPILL_PRESSURE'))::BIGINT AS spill_pressure,
       count(*) FILTER (WHERE list_contains(found, 'GC_PRESSURE'))::BIGINT AS gc_pressure,
       count(*) FILTER (WHERE len(coalesce(found, [])) > 0)::BIGINT AS any_finding
FROM stage_codes GROUP BY event_log
