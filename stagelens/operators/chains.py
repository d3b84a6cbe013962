"""The longest chain of stages in a job, which decides how long the job takes."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.functions.columns import ratio_or_zero


def longest_through(stages: list[dict]) -> list[int]:
    """For each stage (stage_id, duration_ms, parent_ids), in order of id, the longest chain that contains it.

    Parents have lower ids, so one pass up and one pass down suffice.
    """
    above: dict[int, int] = {}
    for stage in stages:
        known = (above[parent] for parent in stage["parent_ids"] if parent in above)
        above[stage["stage_id"]] = stage["duration_ms"] + max(known, default=0)
    below: dict[int, int] = defaultdict(int)
    for stage in reversed(stages):
        length = stage["duration_ms"] + below[stage["stage_id"]]
        for parent in stage["parent_ids"]:
            if parent < stage["stage_id"]:
                below[parent] = max(below[parent], length)
    return [above[stage["stage_id"]] + below[stage["stage_id"]] for stage in stages]


def _through(stages: Column) -> Column:
    @F.arrow_udf("array<bigint>")
    def lengths(jobs: pa.Array) -> pa.Array:
        return pa.array([longest_through(job) for job in jobs.to_pylist()], pa.list_(pa.int64()))

    return lengths(stages)


def critical_path(completed: DataFrame, listed: DataFrame) -> DataFrame:
    """Each job's stages with ``job_ms``, the job's longest chain, and how much longer a stage could take within it.

    ``completed`` comes from ``context.completed_stages`` and ``listed`` from
    ``context.job_stages``.  A chain leads from stages to those that read them,
    within one job.  Stages without slack are ``critical``.  A job's stages
    come together in one row, as they do in the event that starts the job.
    """
    stage = F.struct("stage_id", "duration_ms", "parent_ids")
    jobs = completed.join(listed, ["event_log", "stage_id"]).groupBy("event_log", "job_id").agg(
        F.array_sort(F.collect_list(stage)).alias("stages")
    )
    measured = jobs.withColumn("through", _through(F.col("stages"))).withColumn("job_ms", F.array_max("through"))
    slack = F.col("job_ms") - F.col("stage.through")
    return measured.select("event_log", "job_id", "job_ms", F.explode(F.arrays_zip("stages", "through")).alias("stage")).select(
        "event_log",
        "job_id",
        "stage.stages.stage_id",
        "stage.stages.duration_ms",
        "job_ms",
        slack.alias("slack_ms"),
        (slack == 0).alias("critical"),
    )


def time_on_cores(durations: Sequence[int], cores: int) -> int:
    """When the last task ends if each starts, in the given order, on the core that is free first."""
    free = [0] * min(cores, len(durations))
    for duration in durations:
        heapq.heapreplace(free, free[0] + duration)
    return max(free, default=0)


def _times_on_cores(durations: Column, cores: Sequence[int]) -> Column:
    @F.arrow_udf("array<bigint>")
    def times(stages: pa.Array) -> pa.Array:
        found = [[time_on_cores(stage or [], n) for n in cores] for stage in stages.to_pylist()]
        return pa.array(found, pa.list_(pa.int64()))

    return times(durations)


def runtime_by_cores(completed: DataFrame, listed: DataFrame, tasks: DataFrame, cores: Sequence[int]) -> DataFrame:
    """Per log and number of cores, how long its jobs would take one after another, and how busy the cores would be.

    ``completed`` and ``listed`` are those of :func:`critical_path`, and
    ``tasks`` holds the tasks of each stage's chosen attempt.  A stage has all
    cores to itself, so ``busy_share`` may exceed 1 where stages run side by
    side.  The task times of one stage come together in one row, as they did
    in the scheduler that ran it.
    """
    key = ["event_log", "stage_id"]
    ordered = F.array_sort(F.collect_list(F.struct("task_id", "task_index", "duration_ms")))
    timed = (
        tasks.groupBy(*key)
        .agg(ordered["duration_ms"].alias("durations"), F.sum("duration_ms").alias("task_ms"))
        .select(*key, "task_ms", _times_on_cores(F.col("durations"), cores).alias("times"))
    )
    # Stages without tasks take no time.
    idle = F.array(*(F.lit(0).cast("bigint") for _ in cores))
    counts = F.array(*(F.lit(n) for n in cores))
    stages = (
        completed.join(listed, key)
        .join(timed, key, "left")
        .withColumn("on_cores", F.explode(F.arrays_zip(counts.alias("cores"), F.coalesce("times", idle).alias("ms"))))
    )
    stage = F.struct("stage_id", F.col("on_cores.ms").alias("duration_ms"), "parent_ids")
    jobs = stages.groupBy("event_log", "on_cores.cores", "job_id").agg(
        F.array_sort(F.collect_list(stage)).alias("stages"), F.sum("task_ms").alias("task_ms")
    )
    runs = jobs.withColumn("job_ms", F.array_max(_through(F.col("stages")))).groupBy("event_log", "cores")
    busy = ratio_or_zero(F.col("task_ms"), F.col("cores") * F.col("predicted_ms"))
    totals = runs.agg(F.sum("job_ms").alias("predicted_ms"), F.coalesce(F.sum("task_ms"), F.lit(0)).alias("task_ms"))
    return totals.select("event_log", "cores", "predicted_ms", busy.alias("busy_share"))
