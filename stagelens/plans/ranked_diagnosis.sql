-- include: event_log_tables
-- Every finding at default thresholds, numbered within its stage.
SELECT event_log, stage_id, code, rank::INTEGER AS rank, position::INTEGER AS position FROM ranked
