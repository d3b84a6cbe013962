"""Join strategies agree with a brute-force join; plans shuffle, split and salt as intended."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from stagelens.operators import joins, keys, verify
from stagelens.plans import experiment
from stagelens.session import scoped_settings
from tests.skewed_tables import skewed_tables

COLS = ("id", "key", "value", "dim_value")


@pytest.fixture(scope="module")
def tables(spark):
    # Made-up skewed tables: several hot keys, null keys, negative ids, repeated rows and keys.
    facts = [(i, 0 if i % 3 else i % 50, i % 17) for i in range(-40, 900)]
    facts += [(5, None, 1), (6, None, 2), (7, 2, 3), (7, 2, 3), (8, 777, 4)]
    dims = [(k, k * 10) for k in range(50)] + [(None, 1), (3, 31), (3, 32), (49, 490)]
    salt = [(0, 16, "hot"), (2, 4, None), (3, None, None), (4242, 8, "stale")]
    return (
        spark.createDataFrame(facts, "id bigint, key bigint, value bigint"),
        spark.createDataFrame(dims, "key bigint, dim_value bigint"),
        spark.createDataFrame(salt, "key bigint, buckets int, note string"),
        facts,
        dims,
    )


SMALL = joins.SkewSplit(threshold_bytes=8 << 10, advisory_bytes=8 << 10, map_tasks=8)


def brute_join(facts, dims):
    return Counter(
        (i, k, v, d) for i, k, v in facts for dk, d in dims if k is not None and k == dk
    )


def rows(df):
    return Counter(tuple(r) for r in df.select(*COLS).collect())


def test_strategies_match_brute_force(spark, tables):
    fact, dim, salt, facts, dims = tables
    want = brute_join(facts, dims)
    hot = joins.hot_key_buckets(salt)
    assert rows(joins.merge_join(fact, dim)) == want
    assert rows(joins.salted_join(fact, dim, hot)) == want
    settings = joins.adaptive_skew_settings(32, SMALL)
    with scoped_settings(spark, settings):
        assert rows(joins.adaptive_join(fact, dim, split=SMALL)) == want
    # Salting is exact whatever the bucket counts, including a stale or missing hot list.
    other = spark.createDataFrame([(0, 3), (1, 1), (999, 64)], "key bigint, buckets int")
    assert rows(joins.salted_join(fact, dim, joins.hot_key_buckets(other))) == want


def test_salts_and_replicas(spark, tables):
    fact, dim, salt, facts, dims = tables
    hot = joins.hot_key_buckets(salt)
    buckets = {0: 16, 2: 4, 3: 16, 4242: 8}
    salted = joins.salt_fact(fact, hot).collect()
    assert len(salted) == len(facts)
    for r in salted:
        want = r.id % buckets[r.key] if r.key in buckets else 0
        assert r.salt == want
    copies = joins.replicate_dim(dim, hot).collect()
    assert len(copies) == len(dims) + sum(buckets[k] - 1 for k, _ in dims if k in buckets)


def test_long_hot_key_lists_give_the_same_salts_without_gathering_a_key(spark, tables, monkeypatch):
    fact, dim, salt, *_ = tables
    hot = joins.hot_key_buckets(salt)
    want = joins.salt_fact(fact, hot), joins.replicate_dim(dim, hot)
    monkeypatch.setattr(joins, "MAX_BROADCAST_HOT_KEYS", 0)
    got = joins.salt_fact(fact, hot), joins.replicate_dim(dim, hot)
    for expected, found in zip(want, got, strict=True):
        assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "hashpartitioning(key#" in (plan := joins.plan_text(joins.salt_fact(fact, hot))) and "_slot#" in plan


def test_merge_join_plan_shuffles_without_broadcast(spark, tables):
    fact, dim, *_ = tables
    plan = joins.plan_text(joins.merge_join(fact, dim, partitions=32))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    assert "hashpartitioning(key" in plan and ", 32)" in plan


def test_salted_join_shuffles_on_key_and_salt(spark, tables):
    fact, dim, salt, *_ = tables
    plan = joins.plan_text(joins.salted_join(fact, dim, joins.hot_key_buckets(salt)))
    assert "SortMergeJoin" in plan
    import re

    assert len(re.findall(r"hashpartitioning\(key#\d+L, salt#\d+L, 32\)", plan)) >= 2
    assert "BroadcastHashJoin LeftOuter" in plan  # only the checked hot-key list is broadcast


def test_adaptive_join_splits_hot_partition(spark, data_dir):
    fact = spark.read.parquet(str(data_dir / "sf0.01" / "join_facts.parquet"))
    dim = spark.read.parquet(str(data_dir / "sf0.01" / "join_dims.parquet"))
    before = spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor", None)
    joined = joins.adaptive_join(fact, dim, split=SMALL)
    with scoped_settings(spark, joins.adaptive_skew_settings(32, SMALL)):
        joined.collect()
    assert "skew=true" in joins.plan_text(joined, "simple")
    assert spark.conf.get("spark.sql.adaptive.skewJoin.skewedPartitionFactor", None) == before


def test_salting_shrinks_largest_slice(spark, tables):
    fact, _, salt, *_ = tables
    hot = joins.hot_key_buckets(salt)
    per_key = fact.groupBy("key").count().agg(F.max("count")).first()[0]
    per_slice = joins.salt_fact(fact, hot).groupBy("key", "salt").count().agg(F.max("count")).first()[0]
    assert per_slice * 8 < per_key


def test_multiset_diff_counts_duplicates(spark):
    left = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (3, "c")], "x int, y string")
    right = spark.createDataFrame([(1, "a"), (2, None), (2, None), (4, "d")], "x int, y string")
    got = Counter(tuple(r) for r in verify.multiset_diff(left, right, ["x", "y"]).collect())
    assert got == Counter({("left", 1, "a"): 2, ("left", 3, "c"): 1, ("right", 2, None): 1, ("right", 4, "d"): 1})
    assert verify.multiset_diff(left, left, ["x", "y"]).count() == 0


@pytest.mark.parametrize("changed", [0, 1, 3000])
def test_stored_differences_are_those_of_all_rows(spark, changed):
    rows = [(i, None if i % 7 == 0 else f"v{i % 50}") for i in range(6000)] + [(1, "twice")] * 2
    other = [(i, "new") if i < changed else (i, value) for i, value in rows[:-1]] + [(1, "twice")] * (2 if changed == 1 else 1)
    left, right = (spark.createDataFrame(own, "x int, y string").repartition(3) for own in (rows, other[::-1]))
    ranges = verify.differing_ranges(left, right, ["x", "y"]).count()
    assert ranges == {0: 0, 1: 3}.get(changed, ranges)
    got, want = (Counter(map(tuple, f(left, right, ["x", "y"]).collect())) for f in (verify.stored_differences, verify.multiset_diff))
    assert got == want and bool(want) == bool(changed)


def test_compare_strategies_fails_on_mismatch(spark):
    a = spark.createDataFrame([(1,), (1,)], "x int")
    b = spark.createDataFrame([(1,)], "x int")
    report = verify.compare_strategies(a, {"same": a}, ["x"]).collect()
    assert report[0].equal
    with pytest.raises(verify.MismatchError):
        verify.compare_strategies(a, {"short": b}, ["x"])


def test_key_reports_match_brute_force(spark, tables):
    fact, dim, salt, facts, dims = tables
    counts = Counter(k for _, k, _ in facts if k is not None)
    n = sum(counts.values())
    dim_counts = Counter(k for k, _ in dims)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = keys.join_key_frequencies(fact, dim, 5).orderBy("position").collect()
    assert [(r.key, r.rows, r.dim_rows) for r in got] == [(k, c, dim_counts.get(k, 0)) for k, c in top]
    assert got[0].share == pytest.approx(top[0][1] / n)
    audit = {(r.issue, r.key): r.rows for r in keys.dimension_key_audit(fact, dim, salt).collect()}
    assert audit[("null_dim_key", None)] == 1
    assert audit[("duplicate_dim_key", 3)] == 3 and audit[("duplicate_dim_key", 49)] == 2
    assert audit[("orphan_fact_key", 777)] == 1
    assert audit[("unused_salt_key", 4242)] == 0
    assert not any(issue == "unused_salt_key" and k == 0 for issue, k in audit)


def test_salt_bucket_search_matches_brute_force(spark, tables):
    fact, _, salt, facts, _ = tables
    n = sum(1 for _, k, _ in facts if k is not None)
    limit = -(-n // 32)
    got = {r.key: (r.rows, r.buckets_needed, r.declared) for r in keys.salt_bucket_search(fact, salt, 32).collect()}
    for key, declared in [(0, 16), (2, 4), (3, None), (4242, 8)]:
        ids = [i for i, k, _ in facts if k == key]
        need = None
        for b in [2**e for e in range(11)]:
            if not ids or max(Counter(i % b for i in ids).values()) <= limit:
                need = b
                break
        assert got[key] == (len(ids), need if ids else 1, declared)


def test_heavy_hitters_guarantee(spark, tables):
    fact, _, _, facts, _ = tables
    counts = Counter(k for _, k, _ in facts if k is not None)
    n = sum(counts.values())
    got = {r.key: r.est_rows for r in keys.approx_heavy_hitters(fact, phi=0.01, eps=0.001).collect()}
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.009 * n:
            assert k not in got
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.001 * n


def test_distinct_estimate_within_five_percent(spark, data_dir):
    fact = spark.read.parquet(str(data_dir / "sf0.1" / "join_facts.parquet"))
    row = keys.approx_distinct_keys({"f": fact}).first()
    exact = fact.filter("key is not null").select("key").distinct().count()
    assert abs(row.approx_keys - exact) <= 0.05 * exact
    assert row.exact_rows == fact.count()


def test_generated_tables_have_the_documented_shape(spark):
    fact, dim = skewed_tables(spark, rows=100_000, hot_rows=80_000, dim_rows=10_000)
    counts = {r.key: r["count"] for r in fact.groupBy("key").count().collect()}
    # Ids 80,000 and 90,000 also map to key 0.
    assert counts[0] == 80_002 and counts[1] == 2 and len(counts) == 10_000
    hot = spark.createDataFrame([(0, 16)], "key bigint, buckets int")
    assert joins.replicate_dim(dim, joins.hot_key_buckets(hot)).count() == 10_015
    assert joins.salted_join(fact, dim, joins.hot_key_buckets(hot)).count() == 100_000


def test_experiment_registers_its_runs(spark, tables, tmp_path):
    fact, dim, salt, *_ = tables
    report = experiment.hot_key_join_experiment(fact, dim, salt, str(tmp_path / "exp"))
    assert {r.mode: r.equal_to_baseline for r in report.collect()} == {"baseline": True, "aqe": True, "salted": True}
    runs = {r.mode: r for r in spark.read.parquet(str(tmp_path / "exp" / "runs")).collect()}
    assert set(runs) == {"baseline", "aqe", "salted"}
    assert runs["aqe"].baseline_run_id == runs["baseline"].run_id
    assert runs["salted"].baseline_run_id == runs["baseline"].run_id
    assert runs["baseline"].baseline_run_id is None and runs["baseline"].write_wall_time_seconds > 0


def test_mitigation_timing_reports_each_mode(spark, data_dir, tmp_path):
    base = data_dir / "sf0.01"
    fact = spark.read.parquet(str(base / "join_facts.parquet"))
    dim = spark.read.parquet(str(base / "join_dims.parquet"))
    salt = spark.read.parquet(str(base / "salt_keys.parquet"))
    rows = {r.mode: r for r in experiment.join_mitigation_timing(fact, dim, salt, str(tmp_path / "t"), split=SMALL).collect()}
    assert set(rows) == {"baseline", "aqe", "salted"}
    assert all(r.wall_seconds > 0 and r.speedup_vs_baseline > 0 for r in rows.values())
    assert rows["baseline"].speedup_vs_baseline == pytest.approx(1.0)
    # The adaptive join split the hot partition, so one of its stages ran more than 32 tasks.
    assert rows["aqe"].max_stage_tasks > 32
