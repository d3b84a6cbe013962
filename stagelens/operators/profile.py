"""Per-stage figures: totals, duration distribution, imbalance, spill and GC shares.

Everything is one ``groupBy(event_log, stage_id).agg(...)`` over the tasks of
each stage's chosen attempt.  Sums, maxima and ``max_by`` combine partially
before the shuffle; the exact median and 95th percentile keep one count per
distinct duration of a stage, which is bounded by the stage's task count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.functions.columns import ratio_or_zero

STAGE_KEY = ("event_log", "stage_id")

# The 95th percentile is reported only for stages with at least this many tasks.
P95_MIN_TASKS = 20


def _vs_uniform(share: Column, tasks: Column) -> Column:
    # share / (1.0 / n), in that order: multiplying by n can differ in the last bit.
    return share / (F.lit(1.0) / tasks.cast("double"))


def stage_profile(tasks: DataFrame) -> DataFrame:
    """One wide row of unrounded figures per chosen stage with at least one task.

    ``tasks`` is the output of ``chosen_attempt_tasks``.  The slowest task is
    the longest one, the lowest task id winning ties.
    """
    gc_ratio = ratio_or_zero(F.col("jvm_gc_time_ms"), F.col("executor_run_time_ms"))
    slowest = F.max_by(
        F.struct(
            "task_id",
            "task_index",
            "duration_ms",
            "executor_run_time_ms",
            "jvm_gc_time_ms",
            "shuffle_read_bytes",
            "shuffle_read_records",
        ),
        F.struct(
            F.col("duration_ms"), (-F.col("task_id")).alias("t"), (-F.col("task_index")).alias("i")
        ),
    )
    agg = tasks.groupBy(*STAGE_KEY).agg(
        F.count("*").alias("task_count"),
        F.sum("shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.sum("shuffle_read_records").alias("shuffle_read_records"),
        F.sum("input_bytes").alias("input_bytes"),
        F.sum("executor_run_time_ms").alias("executor_run_time_ms"),
        F.sum("jvm_gc_time_ms").alias("jvm_gc_time_ms"),
        F.sum(F.col("spill_memory_bytes") + F.col("spill_disk_bytes")).alias("spill_bytes"),
        F.percentile(F.col("duration_ms"), [0.5, 0.95]).alias("quantiles"),
        F.max("duration_ms").alias("max_duration"),
        F.max("shuffle_read_bytes").alias("max_bytes"),
        F.max("shuffle_read_records").alias("max_records"),
        F.max(gc_ratio).alias("worst_task_gc_share"),
        slowest.alias("slowest"),
    )
    n = F.col("task_count")
    median = F.col("quantiles")[0]
    max_ms = F.col("max_duration").cast("double")
    byte_share = ratio_or_zero(F.col("max_bytes"), F.col("shuffle_read_bytes"))
    record_share = ratio_or_zero(F.col("max_records"), F.col("shuffle_read_records"))
    slow = F.col("slowest")
    return agg.select(
        *STAGE_KEY,
        "task_count",
        "shuffle_read_bytes",
        "shuffle_read_records",
        "input_bytes",
        "executor_run_time_ms",
        "jvm_gc_time_ms",
        "spill_bytes",
        median.alias("median_ms"),
        F.when(n >= P95_MIN_TASKS, F.col("quantiles")[1]).alias("p95_ms"),
        max_ms.alias("max_ms"),
        F.when(median == 0, F.lit(float("inf"))).otherwise(max_ms / median).alias("max_to_median"),
        byte_share.alias("byte_share"),
        _vs_uniform(byte_share, n).alias("byte_vs_uniform"),
        record_share.alias("record_share"),
        _vs_uniform(record_share, n).alias("record_vs_uniform"),
        ratio_or_zero(
            F.col("spill_bytes"), F.col("input_bytes") + F.col("shuffle_read_bytes")
        ).alias("spill_share"),
        ratio_or_zero(F.col("jvm_gc_time_ms"), F.col("executor_run_time_ms")).alias(
            "stage_gc_share"
        ),
        ratio_or_zero(slow["jvm_gc_time_ms"], slow["executor_run_time_ms"]).alias(
            "slowest_task_gc_share"
        ),
        "worst_task_gc_share",
        slow["task_id"].alias("slowest_task_id"),
        slow["task_index"].alias("slowest_task_index"),
        slow["duration_ms"].alias("slowest_duration_ms"),
        slow["executor_run_time_ms"].alias("slowest_run_time_ms"),
        slow["jvm_gc_time_ms"].alias("slowest_gc_time_ms"),
        slow["shuffle_read_bytes"].alias("slowest_shuffle_read_bytes"),
        slow["shuffle_read_records"].alias("slowest_shuffle_read_records"),
        F.col("max_bytes").alias("max_task_shuffle_read_bytes"),
        F.col("max_records").alias("max_task_shuffle_read_records"),
    )


PROFILE_COLUMNS = (
    "event_log",
    "stage_id",
    "task_count",
    "shuffle_read_bytes",
    "shuffle_read_records",
    "input_bytes",
    "executor_run_time_ms",
    "jvm_gc_time_ms",
    "spill_bytes",
    "median_ms",
    "p95_ms",
    "max_ms",
    "max_to_median",
    "byte_share",
    "byte_vs_uniform",
    "record_share",
    "record_vs_uniform",
    "spill_share",
    "stage_gc_share",
    "slowest_task_gc_share",
    "worst_task_gc_share",
)


def stage_totals(profile: DataFrame) -> DataFrame:
    """Task count and exact 64-bit sums per stage."""
    return profile.select(
        *STAGE_KEY,
        "task_count",
        "shuffle_read_bytes",
        "shuffle_read_records",
        "input_bytes",
        "executor_run_time_ms",
        "jvm_gc_time_ms",
        "spill_bytes",
    )


def task_duration_stats(profile: DataFrame) -> DataFrame:
    """Median, 95th percentile (null below 20 tasks), maximum and max-to-median per stage."""
    return profile.select(
        *STAGE_KEY, "task_count", "median_ms", "p95_ms", "max_ms", "max_to_median"
    )


def shuffle_byte_imbalance(profile: DataFrame) -> DataFrame:
    """The largest task's share of shuffle-read bytes, and that share against an even split."""
    return profile.select(
        *STAGE_KEY, F.col("byte_share").alias("share"), F.col("byte_vs_uniform").alias("vs_uniform")
    )


def shuffle_record_imbalance(profile: DataFrame) -> DataFrame:
    """The largest task's share of shuffle-read records, and that share against an even split."""
    return profile.select(
        *STAGE_KEY,
        F.col("record_share").alias("share"),
        F.col("record_vs_uniform").alias("vs_uniform"),
    )


def spill_share(profile: DataFrame) -> DataFrame:
    """Spilled bytes over input plus shuffle-read bytes (0.0 when that sum is 0)."""
    return profile.select(
        *STAGE_KEY,
        "spill_bytes",
        "input_bytes",
        "shuffle_read_bytes",
        F.col("spill_share").alias("share"),
    )


def gc_shares(profile: DataFrame) -> DataFrame:
    """GC time over run time for the stage, its slowest task and its worst task."""
    return profile.select(
        *STAGE_KEY,
        F.col("stage_gc_share").alias("stage_share"),
        F.col("slowest_task_gc_share").alias("slowest_task_share"),
        F.col("worst_task_gc_share").alias("worst_task_share"),
    )


def slowest_task_per_stage(profile: DataFrame) -> DataFrame:
    """The longest task of each stage (lowest task id on ties) with its data and GC figures."""
    return profile.select(
        *STAGE_KEY,
        F.col("slowest_task_id").alias("task_id"),
        F.col("slowest_task_index").alias("task_index"),
        F.col("slowest_duration_ms").alias("duration_ms"),
        F.col("slowest_run_time_ms").alias("executor_run_time_ms"),
        F.col("slowest_gc_time_ms").alias("jvm_gc_time_ms"),
        F.col("slowest_shuffle_read_bytes").alias("shuffle_read_bytes"),
        F.col("slowest_shuffle_read_records").alias("shuffle_read_records"),
    )


def straggler_alignment(profile: DataFrame) -> DataFrame:
    """Whether the slowest task also holds the stage's most shuffle bytes and records.

    The rules do not require this; it tells apart a straggler caused by its
    data from one that is slow for other reasons.
    """
    def aligned(mine: str, top: str) -> Column:
        return (F.col(mine) == F.col(top)) & (F.col(top) > 0)

    return profile.filter(F.col("task_count") >= 2).select(
        *STAGE_KEY,
        "slowest_task_id",
        aligned("slowest_shuffle_read_bytes", "max_task_shuffle_read_bytes").alias("bytes_aligned"),
        aligned("slowest_shuffle_read_records", "max_task_shuffle_read_records").alias(
            "records_aligned"
        ),
    )


def heaviest_shuffle_stage(profile: DataFrame, chosen: DataFrame) -> DataFrame:
    """Per log, the stage with the most shuffle-read bytes among stages of at least two tasks.

    The lowest stage id wins ties; logs without such a stage give no row.
    """
    candidates = profile.filter(
        (F.col("task_count") >= 2) & (F.col("shuffle_read_bytes") > 0)
    ).join(chosen.select(*STAGE_KEY, "status"), list(STAGE_KEY))
    best = F.max_by(
        F.struct("stage_id", "status", "task_count", "shuffle_read_bytes"),
        F.struct(F.col("shuffle_read_bytes"), (-F.col("stage_id")).alias("s")),
    ).alias("best")
    return candidates.groupBy("event_log").agg(best).select("event_log", "best.*")


def approx_task_duration_quantiles(tasks: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p95 and p99 task durations per stage, in bounded memory per stage.

    ``percentile_approx`` keeps a mergeable summary whose rank error is at most
    ``1 / accuracy`` of the task count and always returns observed values.
    """
    q = F.percentile_approx(F.col("duration_ms"), [0.5, 0.95, 0.99], accuracy)
    agg = tasks.groupBy(*STAGE_KEY).agg(F.count("*").alias("task_count"), q.alias("q"))
    return agg.select(
        *STAGE_KEY,
        "task_count",
        *[F.col("q")[i].cast("double").alias(name) for i, name in enumerate(("p50_ms", "p95_ms", "p99_ms"))],
    )
