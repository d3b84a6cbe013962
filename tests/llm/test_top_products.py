"""Exact search against brute force on vectors made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from stagelens.llm import top_products as search


def slow(vectors, queries, k):
    found = []
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("bucket", [16, 8192])
def test_equals_brute_force(spark, monkeypatch, bucket):
    monkeypatch.setattr(search, "BUCKET_VECTORS", bucket)
    rng = random.Random(5)
    vectors = {i: [rng.randrange(-900, 900) // rng.choice((1, 1, 40)) for _ in range(12)] for i in range(300)}
    vectors |= {i: [500] * 12 for i in range(300, 420)} | {420: [0] * 12, 421: [7], 422: []}
    rows = [(i, v, 1) for i, v in vectors.items()] + [(500, None, 1), (None, [9] * 12, 1)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>, length int").repartition(6)
    found = search.top_products(table, F.col("vec_id") % 60 == 0, k=7).collect()
    assert sorted(tuple(r) for r in found) == slow(vectors, [i for i in vectors if i % 60 == 0], 7)


def test_few_vectors_and_none(spark):
    table = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in search.top_products(table, F.lit(True)).orderBy("query_id").collect()] == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert search.top_products(table.limit(0), F.lit(True)).count() == 0


def test_quantised(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    found = [r.q for r in table.select(search.quantised(F.col("v"), 1024).alias("q")).collect()]
    assert found == [[512, -1], None, None, None, None, []]
