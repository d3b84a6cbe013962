-- include: event_log_tables
-- GC over run time for the stage, its slowest task and its worst task.
SELECT event_log, stage_id, stage_gc_share AS stage_share, slowest_task_gc_share AS slowest_task_share,
       worst_task_gc_share AS worst_task_share
FROM profile
