"""Predicted partition loads, sketches, significance tests and change points against slow or exact versions."""

import math
import random
from statistics import median

import pytest
from pyspark.sql import functions as F

from stagelens.operators import joins, placement, summaries
from stagelens.plans import join_jobs, log_jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_predicted_loads_are_those_of_a_shuffle(spark, data_dir, folder):
    base = str(data_dir / folder)
    fact, dim, salt_keys = join_jobs.read_join_tables(spark, base)
    hot = joins.hot_key_buckets(salt_keys)
    sides = {
        "plain": (fact, dim, ["key"]),
        "salted": (joins.salt_fact(fact, hot), joins.replicate_dim(dim, hot), ["key", "salt"]),
    }
    predicted = {(r.layout, r.partition): r for r in join_jobs.predict_partition_load(spark, base).collect()}
    assert len(predicted) == 64
    for layout, (left, right, keys) in sides.items():
        for side, name in ((left, "fact_rows"), (right, "dim_rows")):
            placed = side.dropna(subset=["key"]).repartition(32, *keys).groupBy(F.spark_partition_id().alias("p")).count()
            measured = {r.p: r["count"] for r in placed.collect()}
            assert {p: predicted[layout, p][name] for p in range(32) if predicted[layout, p][name]} == measured
        assert sum(predicted[layout, p].joined_rows for p in range(32)) == joins.merge_join(fact, dim).count()
        assert sum(predicted[layout, p].share for p in range(32)) == pytest.approx(1)


def test_no_rows_place_nothing(spark):
    fact = spark.createDataFrame([], "id long, key long, value long")
    load = placement.partition_load(fact, fact, partitions=4).collect()
    assert [tuple(r) for r in load] == [(p, 0, 0, 0, 0.0, 0.0) for p in range(4)]


def test_key_overlap_is_close_to_exact_counts(spark):
    facts = spark.range(0, 200_000).selectExpr("if(id % 7 = 0, null, id) key")
    dims = spark.range(150_000, 500_000).selectExpr("id key").union(facts.limit(0))
    rows = summaries.key_overlap(summaries.key_sketch(facts), summaries.key_sketch(dims)).collect()
    matched = sum(1 for i in range(150_000, 200_000) if i % 7)
    exact = {"matched": matched, "facts_only": 200_000 - 28_572 - matched, "dims_only": 350_000 - matched}
    assert {r.part for r in rows} == set(exact)
    assert all(abs(r.approx_keys - exact[r.part]) <= 0.02 * 480_000 for r in rows)
    nothing = summaries.key_overlap(*[summaries.key_sketch(facts.limit(0))] * 2)
    assert [r.approx_keys for r in nothing.collect()] == [0, 0, 0]


def test_durations_from_summaries_lie_within_the_rank_error(spark, data_dir):
    base = str(data_dir / "sf0.01")
    first = log_jobs.task_duration_rollup(spark, base).collect()
    again = log_jobs.task_duration_rollup(spark, base).collect()
    assert sorted(first) == sorted(again)
    analysis = log_jobs.open_logs(spark, base)
    starts = log_jobs.context.app_starts(analysis.context)
    tasks = analysis.chosen_tasks.join(starts, "event_log").groupBy("app_name", F.to_date("started_at").alias("day"))
    exact = {(r[0], r[1]): sorted(r[2]) for r in tasks.agg(F.collect_list("duration_ms")).collect()}
    assert {(r.app_name, r.day): r.tasks for r in first} == {key: len(times) for key, times in exact.items()}
    for r in first:
        times = exact[r.app_name, r.day]
        for q, value in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            low, high = max(1, math.floor((q - 0.02) * len(times))), min(len(times), math.ceil((q + 0.02) * len(times)))
            assert times[low - 1] <= value <= times[high - 1] and value in times


def test_every_mitigation_and_figure_has_a_row(spark, data_dir):
    rows = join_jobs.mitigation_effect_test(spark, str(data_dir / "sf0.01")).collect()
    assert len({(r["mode"], r.metric) for r in rows}) == len(rows) == 14
    assert all(0 < r.p_value <= 1 and r.lower + r.higher <= r.pairs for r in rows)
