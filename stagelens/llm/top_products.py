"""Exact search for the vectors with the highest inner products, pruned by vector length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.llm.staging import staged

# Lengths in one bucket differ by this factor at most.
LENGTH_STEP = 1.1
# Vectors and queries that one task multiplies at once; this bounds its memory.
BUCKET_VECTORS = 8192
BLOCK_QUERIES = 1024
# From this cosine on, a few coordinates rule out most vectors of a bucket.
COORDINATE_COSINE = 0.8
COORDINATES = 8
# Doubles hold every integer up to here.
EXACT = 1 << 53


def _length(vector: Column) -> Column:
    squares = F.transform(vector, lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def quantised(vector: Column, scale: int) -> Column:
    """Each component x as the integer floor(scale * x); null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def into_buckets(vectors: DataFrame) -> DataFrame:
    """Add ``bucket``, which groups vectors of like length, and ``longest``, its greatest length.

    A length that many vectors share is dealt into as many buckets as keep
    each near ``BUCKET_VECTORS`` vectors.  There are at most some thousand
    classes of length, as lengths are doubles and grow by a fixed factor.
    """
    step = F.when(F.col("length") > 0, F.floor(F.log("length") / float(np.log(LENGTH_STEP)))).otherwise(-1 << 20)
    classed = vectors.withColumn("class", step)
    sizes = classed.groupBy("class").agg(
        F.ceil(F.count("*") / BUCKET_VECTORS).alias("parts"), F.max("length").alias("longest")
    )
    part = F.pmod(F.xxhash64("vec_id"), F.col("parts"))
    return classed.join(F.broadcast(sizes), "class").withColumn("bucket", F.struct("class", part.alias("part"))).drop(
        "class", "parts"
    )


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    found = np.zeros((len(vectors), width), dtype=np.int64)
    for row, vector in zip(found, vectors, strict=True):
        row[: len(vector)] = vector
    return found


def _products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, exactly; by floating point only where that is exact too."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < EXACT:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def _candidates(query: np.ndarray, cosine: float, vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which vectors of a bucket may reach the query's local cosine threshold.

    With a high threshold, the query's largest coordinates are compared: the
    rest of both vectors can add no more than the product of their lengths.
    With a low one, only vectors that are too short are left out.
    """
    size = np.sqrt((query.astype(np.float64) ** 2).sum())
    needed = cosine * size * lengths.max(initial=0)
    if cosine < COORDINATE_COSINE:
        return np.flatnonzero(lengths * size >= needed * (1 - 1e-9))
    focus = np.argsort(-np.abs(query))[:COORDINATES]
    own, others = query[focus].astype(np.float64), vectors[:, focus].astype(np.float64)
    rest = np.sqrt(np.maximum(size**2 - own @ own, 0)) * np.sqrt(np.maximum(lengths**2 - (others**2).sum(axis=1), 0))
    return np.flatnonzero(others @ own + rest >= needed - 1e-6 * (1 + abs(needed)))


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, the smaller id first on ties, without the query itself."""
    others = np.flatnonzero(ids != own)
    if len(others) > k:
        least = np.partition(scores[others], len(others) - k)[len(others) - k]
        others = others[scores[others] >= least]
    return others[np.lexsort((ids[others], -scores[others]))[:k]]


def _search(k: int, pruned: bool):
    """A function that finds the local top ``k`` of a block of queries in one bucket."""

    def search(key: tuple, queries: pd.DataFrame, bucket: pd.DataFrame) -> pd.DataFrame:
        columns = ["query_id", "vec_id", "score"]
        if queries.empty or bucket.empty:
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        width = max(queries["vector"].map(len).max(), bucket["vector"].map(len).max())
        asked, vectors = _matrix(queries["vector"], width), _matrix(bucket["vector"], width)
        ids, lengths = bucket["vec_id"].to_numpy(), bucket["length"].to_numpy()
        found = []
        every = None if pruned else _products(asked, vectors)
        for i, query in enumerate(queries.itertuples()):
            if pruned:
                limit = query.length * lengths.max()
                cosine = query.threshold / limit if limit else 0.0
                near = _candidates(asked[i], cosine, vectors, lengths) if cosine > 0 else np.arange(len(ids))
                scores = _products(asked[i : i + 1], vectors[near])[0]
            else:
                near, scores = np.arange(len(ids)), every[i]
            best = _best(scores, ids[near], query.vec_id, k)
            found.append(pd.DataFrame({"query_id": query.vec_id, "vec_id": ids[near][best], "score": scores[best]}))
        return pd.concat(found)[columns]

    return search


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def top_products(vectors: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors.

    ``vectors`` holds ``vec_id`` and ``vector`` (array of long; rows with a
    null are left out, and shorter vectors count as ending in zeros);
    ``is_query`` picks the queries among them.  Returns query_id, rank,
    vec_id and score; ties go to the smaller vec_id, and a query gets fewer
    rows if there are fewer vectors.

    Vectors are grouped into buckets of like length.  Each query first
    searches one bucket of the longest vectors; its k-th best score there is
    a threshold that no later match may fall below.  The query is then sent
    only to the buckets whose longest vector could still reach it.  Within a
    bucket, the threshold over both lengths is a local cosine, which says
    whether to rule vectors out by coordinates or by length before the exact
    products are taken.  The list of buckets has one row for thousands of
    vectors; queries are compared with it in blocks.
    """
    usable = vectors.where("vec_id is not null and vector is not null").select("vec_id", "vector", is_query.alias("asks"))
    rows = staged(into_buckets(usable.withColumn("length", _length(F.col("vector")))), "vectors")
    blocks = max(1, -(-rows.where("asks").count() // BLOCK_QUERIES))
    queries = rows.where("asks").select(
        "vec_id", "vector", "length", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("query_block")
    )
    queries = staged(queries, "queries")
    buckets = staged(rows.groupBy("bucket", "longest").agg(F.count("*").alias("size")), "buckets")
    first = buckets.orderBy(F.desc(F.col("size") > k), F.desc("longest"), "bucket").select("bucket").first()
    opens = F.struct(*(F.lit(value).alias(name) for name, value in first.bucket.asDict().items())) if first else F.lit(None)
    result = "query_id long, vec_id long, score long"

    def searched(sent: DataFrame, pruned: bool) -> DataFrame:
        pairs = sent.select("query_block", F.col("bucket").alias("near")).distinct()
        held = rows.select("vec_id", "vector", "length", F.col("bucket").alias("near"))
        held = held.join(pairs.withColumnRenamed("query_block", "near_block"), "near")
        return (
            sent.groupBy("bucket", "query_block")
            .cogroup(held.groupBy("near", "near_block"))
            .applyInPandas(_search(k, pruned), result)
        )

    opening = staged(_top(searched(queries.withColumn("bucket", opens), pruned=False), k), "opening")
    kth = opening.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("threshold"))
    later = buckets.where(F.col("bucket") != opens)
    reachable = F.col("threshold").isNull() | (F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("threshold"))
    sent = queries.join(kth, "vec_id", "left").join(later, reachable)
    sent = sent.withColumn("threshold", F.coalesce(F.col("threshold").cast("double"), F.lit(float("-inf"))))
    found = searched(sent, pruned=True).union(opening.select("query_id", "vec_id", "score"))
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
