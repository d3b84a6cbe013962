-- Dimension rows, each hot one copied once per salt bucket, the others once with salt 0.
WITH hot AS (
  SELECT key, max(greatest(coalesce(buckets, 16), 1)) AS b
  FROM salt_keys WHERE key IS NOT NULL GROUP BY key
)
SELECT d.key, d.dim_value,
       unnest(CASE WHEN h.b IS NULL THEN [0::BIGINT] ELSE range(0::BIGINT, h.b::BIGINT) END) AS salt
FROM join_dims d
LEFT JOIN hot h ON d.key = h.key
