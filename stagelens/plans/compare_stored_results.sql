-- include: salted_join_tables
-- The rows of both joins, and those that only one of them has.
SELECT (SELECT count(*) FROM plain), (SELECT count(*) FROM salted),
       (SELECT coalesce(sum(n), 0)::BIGINT FROM balance WHERE n > 0),
       (SELECT coalesce(sum(-n), 0)::BIGINT FROM balance WHERE n < 0)
