-- For each declared hot key, the smallest power-of-two bucket count whose slices all fit ceil(N / 32).
WITH lim AS (
  SELECT ceil(count(*) / 32.0)::BIGINT AS lim FROM join_facts WHERE key IS NOT NULL
), declared AS (
  SELECT key, first(buckets ORDER BY buckets NULLS LAST) AS declared
  FROM salt_keys WHERE key IS NOT NULL GROUP BY key
), tried AS (
  SELECT f.key, f.id, unnest([1, 2, 4, 8, 16, 32, 64, 128, 256, 512, 1024])::BIGINT AS b
  FROM join_facts f JOIN declared d ON f.key = d.key
), slices AS (
  SELECT key, b, ((id % b) + b) % b AS salt, count(*) AS rows
  FROM tried GROUP BY 1, 2, 3
), fits AS (
  SELECT key, min(b) AS needed FROM (
    SELECT key, b, max(rows) AS largest FROM slices GROUP BY key, b
  ) WHERE largest <= (SELECT lim FROM lim) GROUP BY key
), counts AS (
  SELECT key, count(*) AS rows FROM join_facts WHERE key IN (SELECT key FROM declared) GROUP BY key
)
SELECT d.key, coalesce(c.rows, 0)::BIGINT AS rows,
       CASE WHEN c.rows IS NULL THEN 1 ELSE fits.needed END::BIGINT AS buckets_needed,
       d.declared::INTEGER AS declared
FROM declared d
LEFT JOIN counts c ON d.key = c.key
LEFT JOIN fits ON d.key = fits.key
