"""Jobs with reference SQL give the same rows as that SQL run by DuckDB on the same tables."""

import math
from collections import Counter

import duckdb
import pytest

from stagelens.plans import join_jobs, log_jobs, reference_sql

JOBS = {**{n: getattr(join_jobs, n) for n in dir(join_jobs)}, **{n: getattr(log_jobs, n) for n in dir(log_jobs)}}
TABLES = ("join_facts", "join_dims", "salt_keys", "app_runs", "log_files", "log_lines")


def normal(value):
    if isinstance(value, float):
        return "inf" if math.isinf(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    return value


def bag(rows):
    return Counter(tuple(normal(v) for v in row) for row in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    base = data_dir / folder
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base / table}.parquet')")
    want = con.execute(reference_sql()[name]).fetchall()
    got = JOBS[name](spark, str(base))
    assert bag(tuple(r) for r in got.collect()) == bag(want)
