-- The 20 most frequent non-null fact keys with rows, share, dimension rows and joined rows.
WITH counts AS (
  SELECT key, count(*) AS rows FROM join_facts WHERE key IS NOT NULL GROUP BY key
), total AS (
  SELECT sum(rows) AS n FROM counts
), top AS (
  SELECT key, rows, row_number() OVER (ORDER BY rows DESC, key ASC) AS position
  FROM counts ORDER BY rows DESC, key ASC LIMIT 20
), dims AS (
  SELECT key, count(*) AS dim_rows FROM join_dims WHERE key IS NOT NULL GROUP BY key
)
SELECT t.position::INTEGER AS position, t.key, t.rows,
       t.rows / (SELECT n FROM total)::DOUBLE AS share,
       coalesce(d.dim_rows, 0)::BIGINT AS dim_rows,
       (t.rows * coalesce(d.dim_rows, 0))::BIGINT AS joined_rows
FROM top t LEFT JOIN dims d ON t.key = d.key
