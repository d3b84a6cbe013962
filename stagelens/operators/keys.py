"""Join-key analysis: which keys are hot, how to salt them, and what breaks one-row-per-key.

Counts per key are partial aggregates, so a key holding a third of all rows
becomes one counter per task before anything is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagelens.operators.joins import match_hot_keys

# Powers of two tried by the salt-bucket search, 1 through 1024.
BUCKET_CHOICES = tuple(2**i for i in range(11))


def _non_null_keys(fact: DataFrame, key: str) -> DataFrame:
    return fact.filter(F.col(key).isNotNull())


def join_key_frequencies(
    fact: DataFrame, dim: DataFrame, k: int = 20, key: str = "key"
) -> DataFrame:
    """The ``k`` most frequent fact keys: rows, share of non-null rows, dimension rows, joined rows.

    The top-k keeps ``k`` rows per task; only those ``k`` keys are then looked
    up in the dimension (a broadcast of at most ``k`` keys).
    """
    keyed = _non_null_keys(fact, key)
    total = keyed.select(F.count("*")).scalar()
    top = (
        keyed.groupBy(key)
        .agg(F.count("*").alias("rows"))
        .orderBy(F.desc("rows"), F.asc(key))
        .limit(k)
    )
    dim_rows = (
        dim.join(F.broadcast(top.select(key)), key, "left_semi")
        .groupBy(key)
        .agg(F.count("*").alias("dim_rows"))
    )
    order = Window.orderBy(F.desc("rows"), F.asc(key))
    joined = top.join(dim_rows, key, "left")
    dim_count = F.coalesce("dim_rows", F.lit(0)).cast("bigint")
    return joined.select(
        F.row_number().over(order).cast("int").alias("position"),
        F.col(key).alias("key"),
        "rows",
        (F.col("rows") / total.cast("double")).alias("share"),
        dim_count.alias("dim_rows"),
        (F.col("rows") * dim_count).alias("joined_rows"),
    )


def dimension_key_audit(
    fact: DataFrame, dim: DataFrame, salt_keys: DataFrame, key: str = "key"
) -> DataFrame:
    """Issues that break a clean one-row-per-key join: ``issue``, ``key``, ``rows``.

    ``null_dim_key`` (dimension rows without a key), ``duplicate_dim_key``
    (keys with several dimension rows), ``orphan_fact_key`` (fact keys with no
    dimension row, with their fact rows) and ``unused_salt_key`` (declared hot
    keys that no fact row uses).
    """
    dim_counts = dim.groupBy(key).agg(F.count("*").alias("rows"))
    nulls = dim_counts.filter(F.col(key).isNull()).select(
        F.lit("null_dim_key").alias("issue"), F.col(key).alias("key"), "rows"
    )
    duplicates = dim_counts.filter(F.col(key).isNotNull() & (F.col("rows") > 1)).select(
        F.lit("duplicate_dim_key").alias("issue"), F.col(key).alias("key"), "rows"
    )
    fact_counts = _non_null_keys(fact, key).groupBy(key).agg(F.count("*").alias("rows"))
    orphans = fact_counts.join(
        dim_counts.filter(F.col(key).isNotNull()).select(key), key, "left_anti"
    ).select(F.lit("orphan_fact_key").alias("issue"), F.col(key).alias("key"), "rows")
    declared = salt_keys.select(key).filter(F.col(key).isNotNull()).distinct()
    used = declared.join(fact.select(key).distinct(), key, "left_semi")
    unused = declared.join(used, key, "left_anti").select(
        F.lit("unused_salt_key").alias("issue"),
        F.col(key).alias("key"),
        F.lit(0).cast("bigint").alias("rows"),
    )
    return nulls.unionByName(duplicates).unionByName(orphans).unionByName(unused)


def salted_key_distribution(salted_fact: DataFrame, hot: DataFrame, key: str = "key") -> DataFrame:
    """Rows per hot key and salt after salting, and each slice's share of its key's rows."""
    counts = (
        match_hot_keys(salted_fact, hot.select(key), key, "left_semi")
        .groupBy(key, "salt")
        .agg(F.count("*").alias("rows"))
    )
    # At most ``buckets`` rows per key, so a window per key is small.
    per_key = Window.partitionBy(key)
    return counts.select(
        F.col(key).alias("key"),
        "salt",
        "rows",
        (F.col("rows") / F.sum("rows").over(per_key)).alias("share_of_key"),
    )


def salt_bucket_search(
    fact: DataFrame,
    salt_keys: DataFrame,
    partitions: int = 32,
    key: str = "key",
    salt_by: str = "id",
) -> DataFrame:
    """For each declared hot key, the smallest power-of-two bucket count whose slices all fit a fair share.

    The fair share is ``ceil(N / partitions)`` for ``N`` non-null fact rows.
    Because every tried count divides 1024, ``salt_by mod b`` follows from
    ``salt_by mod 1024``: the facts are reduced once to at most 1024 counters
    per hot key, and every bucket count is tried on those counters.
    """
    n = _non_null_keys(fact, key).select(F.count("*")).scalar()
    limit = F.ceil(n / F.lit(partitions)).cast("bigint")
    declared = salt_keys.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.first("buckets", ignorenulls=True).alias("declared")
    )
    top = max(BUCKET_CHOICES)
    residues = (
        match_hot_keys(fact, declared.select(key), key, "left_semi")
        .groupBy(key, F.pmod(F.col(salt_by), F.lit(top)).alias("r"))
        .agg(F.count("*").alias("rows"))
    )
    tried = residues.select(
        key, "r", "rows", F.explode(F.array(*[F.lit(b) for b in BUCKET_CHOICES])).alias("b")
    )
    slices = tried.groupBy(key, "b", F.pmod("r", "b").alias("salt")).agg(F.sum("rows").alias("rows"))
    per_choice = slices.groupBy(key, "b").agg(F.max("rows").alias("largest"))
    fitting = (
        per_choice.filter(F.col("largest") <= limit).groupBy(key).agg(F.min("b").alias("needed"))
    )
    rows = residues.groupBy(key).agg(F.sum("rows").alias("rows"))
    return (
        declared.join(rows, key, "left")
        .join(fitting, key, "left")
        .select(
            F.col(key).alias("key"),
            F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
            F.when(F.col("rows").isNull(), F.lit(1))
            .otherwise(F.col("needed"))
            .cast("bigint")
            .alias("buckets_needed"),
            F.col("declared").cast("int").alias("declared"),
        )
    )


def approx_distinct_keys(tables: dict[str, DataFrame], key: str = "key", rsd: float = 0.01) -> DataFrame:
    """Per table: estimated distinct non-null keys (HyperLogLog++, ``rsd`` relative error) and exact rows."""
    parts = [
        df.agg(
            F.approx_count_distinct(key, rsd).cast("bigint").alias("approx_keys"),
            F.count("*").alias("exact_rows"),
        ).select(F.lit(name).alias("table_name"), "approx_keys", "exact_rows")
        for name, df in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def approx_heavy_hitters(
    fact: DataFrame, phi: float = 0.01, eps: float = 0.001, key: str = "key"
) -> DataFrame:
    """Keys holding at least ``phi`` of the non-null rows, found in one bounded-memory pass.

    Spark's frequent-items sketch overstates a count by at most 3.5 / tracked
    items of all rows, so it tracks ``ceil(4 / eps)``.  Reporting estimates of
    at least ``phi * N`` returns every key with that many rows, and none with
    fewer than ``(phi - eps) * N``.
    """
    tracked = math.ceil(4 / eps)
    found = fact.where(F.col(key).isNotNull()).agg(
        F.call_function("approx_top_k", F.col(key), F.lit(math.ceil(1 / (phi - eps))), F.lit(tracked)).alias("top"), F.count("*").alias("n")
    )
    return (
        found.select("n", F.inline("top"))
        .where(F.col("count") >= phi * F.col("n"))
        .select(F.col("item").alias(key), F.col("count").alias("est_rows"))
    )
