"""Where the rows of a join will be placed, worked out from key counts before the join runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.functions.columns import ratio_or_zero
from stagelens.operators import joins


def partition_load(fact: DataFrame, dim: DataFrame, keys: Sequence[str] = ("key",), partitions: int = joins.DEFAULT_PARTITIONS) -> DataFrame:
    """Per shuffle partition, the rows that an inner join on ``keys`` would place there and the rows it would yield.

    ``F.hash`` is the hash by which Spark deals rows over partitions, so the
    figures hold for any join that shuffles both sides on integral or text
    keys.  Rows are counted per key before anything is shuffled, so a hot key
    costs one row per task.  Rows with a null key match nothing and are left out.
    """

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias(name))

    both = counted(fact, "facts").join(counted(dim, "dims"), list(keys), "full").fillna(0, ["facts", "dims"])
    placed = both.groupBy(F.pmod(F.hash(*keys), F.lit(partitions)).alias("partition")).agg(
        F.sum("facts").alias("fact_rows"), F.sum("dims").alias("dim_rows"), F.sum(F.col("facts") * F.col("dims")).alias("joined_rows")
    )
    counts = ["fact_rows", "dim_rows", "joined_rows"]
    every = fact.sparkSession.range(partitions).select(F.col("id").cast("int").alias("partition"))
    laid = every.join(placed, "partition", "left").fillna(0, counts)
    total = placed.agg(F.sum(F.col("fact_rows") + F.col("dim_rows")).alias("total"))
    share = ratio_or_zero(F.col("fact_rows") + F.col("dim_rows"), F.col("total"))
    # The total is one row.
    return laid.join(F.broadcast(total)).select("partition", *counts, share.alias("share"), (share * partitions).alias("vs_uniform"))


def predict_partition_load(fact: DataFrame, dim: DataFrame, hot: DataFrame, partitions: int = joins.DEFAULT_PARTITIONS) -> DataFrame:
    """``partition_load`` of the plain join and of the join salted by ``hot`` (see ``joins.hot_key_buckets``), as ``layout``."""
    plain = partition_load(fact, dim, ("key",), partitions)
    salted = partition_load(joins.salt_fact(fact, hot), joins.replicate_dim(dim, hot), ("key", "salt"), partitions)
    return plain.select(F.lit("plain").alias("layout"), "*").union(salted.select(F.lit("salted"), "*"))
