-- Rows per hot key and salt after salting, with each slice's share of its key.
WITH hot AS (
  SELECT key, max(greatest(coalesce(buckets, 16), 1)) AS b
  FROM salt_keys WHERE key IS NOT NULL GROUP BY key
), slices AS (
  SELECT f.key, (((f.id % h.b) + h.b) % h.b)::BIGINT AS salt, count(*)::BIGINT AS rows
  FROM join_facts f JOIN hot h ON f.key = h.key
  GROUP BY 1, 2
)
SELECT key, salt, rows, rows / sum(rows) OVER (PARTITION BY key)::DOUBLE AS share_of_key
FROM slices
