"""Executor cores that stand idle while stages run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.functions.columns import ratio_or_zero

# A log is swept in slices of this length, with sums carried from slice to slice.
SLICE_MS = 10 * 60 * 1000


def _carried(rows: DataFrame, *names: str) -> DataFrame:
    """Per log and slice, the sums of ``names`` over all earlier slices, and when the next slice with rows begins."""
    totals = rows.groupBy("event_log", "slice").agg(F.min("at_ms").alias("first_ms"), *(F.sum(name).alias(name) for name in names))
    log = Window.partitionBy("event_log").orderBy("slice")
    earlier = log.rowsBetween(Window.unboundedPreceding, -1)
    return totals.select(
        "event_log",
        "slice",
        F.lead("first_ms").over(log).alias("next_ms"),
        *(F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"{name}_before") for name in names),
    )


def idle_time(changes: DataFrame) -> DataFrame:
    """At each moment of ``changes`` (event_log, at_ms, cores, running), the core time so far: idle_ms and cores_ms.

    ``cores`` and ``running`` are what is added or taken away at that moment.
    A log is cut into slices of time, which are summed in parallel, so a long
    log does not end up in one task.
    """
    slice_ = F.floor(F.col("at_ms") / SLICE_MS)
    moments = changes.groupBy("event_log", "at_ms").agg(F.sum("cores").alias("cores"), F.sum("running").alias("running"))
    moments = moments.withColumn("slice", slice_)
    in_slice = Window.partitionBy("event_log", "slice").orderBy("at_ms")
    so_far = in_slice.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_slice.rowsBetween(Window.unboundedPreceding, -1)

    def state(name: str) -> Column:
        return F.col(f"{name}_before") + F.sum(name).over(so_far)

    spans = moments.join(_carried(moments, "cores", "running"), ["event_log", "slice"]).select(
        "event_log",
        "slice",
        "at_ms",
        state("cores").alias("held"),
        state("running").alias("busy"),
        (F.coalesce(F.lead("at_ms").over(in_slice), "next_ms", "at_ms") - F.col("at_ms")).alias("length"),
    )
    idle = F.greatest(F.col("held") - F.col("busy"), F.lit(0)) * F.col("length")
    areas = spans.select("event_log", "slice", "at_ms", idle.alias("idle_ms"), (F.col("held") * F.col("length")).alias("cores_ms"))
    return areas.join(_carried(areas, "idle_ms", "cores_ms"), ["event_log", "slice"]).select(
        "event_log",
        "at_ms",
        *((F.col(f"{name}_before") + F.coalesce(F.sum(name).over(earlier), F.lit(0))).alias(name) for name in ("idle_ms", "cores_ms")),
    )


def idle_task_slots(task_attempts: DataFrame, executors: DataFrame) -> DataFrame:
    """Per stage, from its first launch to its last finish, the core time that its tasks used and that no task used.

    ``task_attempts`` comes from ``attempts.task_attempts`` and ``executors``
    from ``context.executors``.  Every attempt holds a core, whatever its
    outcome.  ``tail_idle_ms`` is the idle time after the stage's last launch,
    which is what its stragglers cost.  Logs without executors give no rows.
    """
    known = executors.filter(F.col("added_ms").isNotNull())
    attempts = task_attempts.filter("launch_ms > 0").join(known.select("event_log").distinct(), "event_log", "left_semi")

    def change(rows: DataFrame, at: str, cores: Column, running: int) -> DataFrame:
        return rows.select("event_log", F.col(at).alias("at_ms"), cores.cast("bigint").alias("cores"), F.lit(running).cast("bigint").alias("running"))

    cores, none = F.col("cores"), F.lit(0)
    removed = known.filter("removed_ms is not null").withColumn("removed_ms", F.greatest("removed_ms", "added_ms"))
    changes = (
        change(attempts, "launch_ms", none, 1)
        .union(change(attempts, "finish_ms", none, -1))
        .union(change(known, "added_ms", cores, 0))
        .union(change(removed, "removed_ms", -cores, 0))
    )
    stages = attempts.groupBy("event_log", "stage_id").agg(
        F.min("launch_ms").alias("began"),
        F.max("launch_ms").alias("last_launch"),
        F.max("finish_ms").alias("ended"),
        F.sum(F.col("finish_ms") - F.col("launch_ms")).alias("used_ms"),
    )
    moments = F.array(*(F.struct(F.lit(name).alias("moment"), F.col(name).alias("at_ms")) for name in ("began", "last_launch", "ended")))

    def at(name: str, moment: str) -> Column:
        return F.max(F.when(F.col("moment") == moment, F.col(name)))

    return (
        stages.select("*", F.inline(moments))
        .join(idle_time(changes), ["event_log", "at_ms"])
        .groupBy("event_log", "stage_id", (F.col("ended") - F.col("began")).alias("span_ms"), "used_ms")
        .agg(
            (at("idle_ms", "ended") - at("idle_ms", "began")).alias("idle_ms"),
            (at("idle_ms", "ended") - at("idle_ms", "last_launch")).alias("tail_idle_ms"),
            (at("cores_ms", "ended") - at("cores_ms", "began")).alias("cores_ms"),
        )
        .withColumn("idle_share", ratio_or_zero(F.col("idle_ms"), F.col("cores_ms")))
        .drop("cores_ms")
    )
