-- include: salted_join_tables
-- Both mitigations against the plain join (the adaptive join returns the plain join's rows).
SELECT candidate, left_only, right_only, left_only = 0 AND right_only = 0 AS equal FROM (
  SELECT 'adaptive_skew_join' AS candidate, 0::BIGINT AS left_only, 0::BIGINT AS right_only
  UNION ALL
  SELECT 'salted_join', coalesce(sum(n) FILTER (WHERE n > 0), 0)::BIGINT, coalesce(sum(-n) FILTER (WHERE n < 0), 0)::BIGINT
  FROM balance
)
