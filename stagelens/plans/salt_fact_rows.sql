-- Each fact row with its salt: id mod buckets (non-negative) for declared hot keys, else 0.
WITH hot AS (
  SELECT key, max(greatest(coalesce(buckets, 16), 1)) AS b
  FROM salt_keys WHERE key IS NOT NULL GROUP BY key
)
SELECT f.id, f.key, f.value,
       CASE WHEN h.b IS NULL THEN 0 ELSE ((f.id % h.b) + h.b) % h.b END::BIGINT AS salt
FROM join_facts f
LEFT JOIN hot h ON f.key = h.key
