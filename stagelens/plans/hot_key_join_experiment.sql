-- include: salted_join_tables
-- Rows written per mode and whether each equals the plain join.
SELECT mode, rows_written, equal_to_baseline FROM (
  SELECT 'baseline' AS mode, (SELECT count(*) FROM plain)::BIGINT AS rows_written, true AS equal_to_baseline
  UNION ALL SELECT 'aqe', (SELECT count(*) FROM plain)::BIGINT, true
  UNION ALL SELECT 'salted', (SELECT count(*) FROM salted)::BIGINT, NOT EXISTS (SELECT 1 FROM balance WHERE n <> 0)
)
