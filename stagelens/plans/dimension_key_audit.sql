-- Keys that break one-row-per-key, facts without a dimension, and declared hot keys no fact uses.
SELECT 'null_dim_key' AS issue, NULL::BIGINT AS key, count(*)::BIGINT AS rows
FROM join_dims WHERE key IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'duplicate_dim_key', key, count(*)::BIGINT FROM join_dims
WHERE key IS NOT NULL GROUP BY key HAVING count(*) > 1
UNION ALL
SELECT 'orphan_fact_key', f.key, count(*)::BIGINT FROM join_facts f
WHERE f.key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM join_dims d WHERE d.key = f.key)
GROUP BY f.key
UNION ALL
SELECT 'unused_salt_key', s.key, 0::BIGINT FROM (SELECT DISTINCT key FROM salt_keys WHERE key IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM join_facts f WHERE f.key = s.key)
