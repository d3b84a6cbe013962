"""Joins for tables with hot keys: plain sort-merge, adaptive skew split, and salting.

All three strategies return the same rows as the inner equi-join on the key
(null keys never match, duplicates on either side multiply).  None of them
broadcasts the fact or the dimension; the only broadcast is the list of hot
keys, and only after its size has been checked.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 32
DEFAULT_BUCKETS = 16
# A hot-key list longer than this is joined with a shuffle instead of being broadcast.
MAX_BROADCAST_HOT_KEYS = 100_000


@dataclass(frozen=True)
class SkewSplit:
    """When and how finely adaptive execution splits a skewed join partition.

    ``map_tasks`` first deals the fact over so many tasks.  Spark splits a
    partition between the outputs of map tasks, so a table that is read as one
    split needs it; larger ones do not.
    """

    factor: float = 2.0
    threshold_bytes: int = 1 << 20
    advisory_bytes: int = 1 << 20
    map_tasks: int | None = None


def merge_join(
    fact: DataFrame, dim: DataFrame, on: str = "key", partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Inner equi-join, both sides hash-partitioned on ``on`` into ``partitions``, sort-merged.

    The ``merge`` hint rules out a broadcast, so the hot key's rows all meet
    in one task: this is the baseline that the mitigations are measured against.
    """
    left = fact.repartition(partitions, on)
    right = dim.repartition(partitions, on)
    return left.join(right.hint("merge"), on, "inner")


def adaptive_skew_settings(partitions: int = DEFAULT_PARTITIONS, split: SkewSplit = SkewSplit()) -> dict[str, str]:
    """Settings that let adaptive execution split skewed join partitions, with broadcasting off."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": str(split.factor),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(split.threshold_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(split.advisory_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": str(partitions),
    }


def adaptive_join(fact: DataFrame, dim: DataFrame, on: str = "key", split: SkewSplit = SkewSplit()) -> DataFrame:
    """Inner equi-join left to adaptive execution's skew split.

    There is deliberately no ``repartition`` on the key: an explicit
    repartition fixes the partitioning and keeps the skewed partition whole.
    Run the action inside ``scoped_settings(spark, adaptive_skew_settings(...))``.
    """
    spread = fact.repartition(split.map_tasks) if split.map_tasks else fact
    return spread.join(dim.hint("merge"), on, "inner")


def match_hot_keys(rows: DataFrame, hot: DataFrame, key: str, how: str = "left") -> DataFrame:
    """Join ``rows`` to the list of ``hot`` keys (``how``: left or left_semi) without gathering a hot key.

    A list of at most ``MAX_BROADCAST_HOT_KEYS`` keys is broadcast.  A longer
    one is copied into ``DEFAULT_BUCKETS`` slots and shuffled on key and slot,
    with the rows dealt over the slots by their hash.
    """
    count = hot.count()
    if count <= MAX_BROADCAST_HOT_KEYS:
        return rows.join(F.broadcast(hot), key, how)
    log.warning("hot-key list has %d rows (> %d); joining it with a shuffle", count, MAX_BROADCAST_HOT_KEYS)
    copies = hot.withColumn("_slot", F.explode(F.sequence(F.lit(0), F.lit(DEFAULT_BUCKETS - 1))))
    slot = F.pmod(F.xxhash64(*rows.columns), F.lit(DEFAULT_BUCKETS)).cast("int")
    return rows.withColumn("_slot", slot).join(copies, [key, "_slot"], how).drop("_slot")


def hot_key_buckets(
    salt_keys: DataFrame, default_buckets: int = DEFAULT_BUCKETS, key: str = "key"
) -> DataFrame:
    """Distinct declared hot keys with their bucket count (``default_buckets`` when unset, at least 1)."""
    buckets = F.greatest(F.coalesce(F.col("buckets").cast("int"), F.lit(default_buckets)), F.lit(1))
    return (
        salt_keys.filter(F.col(key).isNotNull())
        .select(F.col(key).alias(key), buckets.alias("_buckets"))
        .groupBy(key)
        .agg(F.max("_buckets").alias("_buckets"))
    )


def _salt_source(df: DataFrame, salt_by: str) -> F.Column:
    integral = isinstance(df.schema[salt_by].dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType))
    return F.col(salt_by) if integral else F.xxhash64(salt_by)


def salt_fact(
    fact: DataFrame, hot: DataFrame, key: str = "key", salt_by: str = "id"
) -> DataFrame:
    """Add ``salt``: ``salt_by mod b`` (non-negative) for rows of hot keys, 0 for all others.

    ``hot`` comes from :func:`hot_key_buckets`.  The salt depends only on the
    row, so a retried task salts it the same way.
    """
    salt = F.when(
        F.col("_buckets").isNotNull(), F.pmod(_salt_source(fact, salt_by), F.col("_buckets"))
    ).otherwise(F.lit(0)).cast("bigint")
    return match_hot_keys(fact, hot, key).select(*fact.columns, salt.alias("salt"))


def replicate_dim(dim: DataFrame, hot: DataFrame, key: str = "key") -> DataFrame:
    """Copy each hot dimension row once per salt bucket; keep every other row once with salt 0.

    One pass with ``explode(sequence(...))`` replaces the filter, cross join
    and union of the textbook rewrite.
    """
    salts = F.when(
        F.col("_buckets").isNotNull(),
        F.sequence(F.lit(0).cast("bigint"), (F.col("_buckets") - 1).cast("bigint")),
    ).otherwise(F.array(F.lit(0).cast("bigint")))
    return match_hot_keys(dim, hot, key).select(*dim.columns, F.explode(salts).alias("salt"))


def salted_join(
    fact: DataFrame,
    dim: DataFrame,
    hot: DataFrame,
    key: str = "key",
    salt_by: str = "id",
    partitions: int = DEFAULT_PARTITIONS,
) -> DataFrame:
    """Join salted facts to replicated dimensions on key and salt, then drop the salt.

    Valid for inner joins (and fact-side left joins): each fact row meets every
    dimension row of its key exactly once, whatever the bucket counts or
    however stale the hot-key list is.
    """
    salted = salt_fact(fact, hot, key, salt_by).repartition(partitions, key, "salt")
    copies = replicate_dim(dim, hot, key).repartition(partitions, key, "salt")
    joined = salted.join(copies.hint("merge"), [key, "salt"], "inner")
    dim_rest = [c for c in dim.columns if c != key]
    return joined.select(*fact.columns, *dim_rest)


def plan_text(df: DataFrame, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints, for checks on the chosen plan."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def stage_task_counts(spark: SparkSession, job_group: str) -> list[int]:
    """Task counts of the stages run under ``job_group``, from Spark's status tracker."""
    tracker = spark.sparkContext.statusTracker()
    counts = []
    for job_id in tracker.getJobIdsForGroup(job_group):
        job = tracker.getJobInfo(job_id)
        for stage_id in job.stageIds if job else []:
            stage = tracker.getStageInfo(stage_id)
            if stage is not None:
                counts.append(stage.numTasks)
    return counts
