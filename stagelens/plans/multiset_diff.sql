-- include: salted_join_tables
-- Rows by which the plain and the salted join differ, repeated by the difference.
SELECT CASE WHEN n > 0 THEN 'left' ELSE 'right' END AS side, id, key, value, dim_value
FROM (SELECT *, unnest(range(abs(n))) AS copy FROM balance WHERE n <> 0)
