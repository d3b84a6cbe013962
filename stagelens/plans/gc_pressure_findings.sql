-- include: event_log_tables
-- Stages whose slowest task spent at least a fifth of its run time in GC.
SELECT event_log, stage_id, jvm_gc_time_ms, executor_run_time_ms, stage_gc_share, slowest_task_gc_share,
       worst_task_gc_share
FROM profile WHERE task_count >= 2 AND slowest_task_gc_share >= 0.2
