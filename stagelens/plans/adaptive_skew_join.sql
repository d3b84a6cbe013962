-- Inner equi-join of facts and dimensions on key; null keys never match, duplicates multiply.
SELECT f.id, f.key, f.value, d.dim_value
FROM join_facts f
JOIN join_dims d ON f.key = d.key
