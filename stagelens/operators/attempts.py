"""Resolve task retries and stage attempts to the tasks a diagnosis should see.

All keys start with ``event_log``, so many applications are analysed at once
and two logs may reuse the same stage ids.  Every "last" or "best" choice is a
``max_by`` aggregate, which Spark combines partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.functions.columns import ratio_or_zero
from stagelens.operators.events import METRICS

TASK_KEY = ("event_log", "stage_id", "stage_attempt_id", "task_index")
ATTEMPT_KEY = ("event_log", "stage_id", "stage_attempt_id")
STAGE_KEY = ("event_log", "stage_id")

# Preference among a stage's attempts: completed, then incomplete, then failed.
STATUS_PRIORITY = {"completed": 2, "incomplete": 1, "failed": 0}


def latest_task_attempts(tasks: DataFrame, kept: tuple[str, ...] = METRICS) -> DataFrame:
    """One successful attempt per task index: the highest attempt number, the later line on ties.

    ``tasks`` holds successful task events with ids and metrics (see
    ``successful_tasks``).  Failures were removed before this choice, so a
    later failed retry never hides a success.  ``kept`` names the columns
    returned beside the ids.
    """
    best = F.max_by(F.struct("task_id", "attempt", *kept), F.struct("attempt", "line_number")).alias("best")
    return tasks.groupBy(*TASK_KEY).agg(best).select(*TASK_KEY, "best.*")


def stage_attempt_states(stage_events: DataFrame) -> DataFrame:
    """Status of each stage attempt from its last stage event, name from its last named submission."""
    named = F.when(F.col("name").isNotNull(), F.col("line_number"))
    states = stage_events.groupBy(*ATTEMPT_KEY).agg(
        F.max_by("name", named).alias("name"),
        F.max_by("status", "line_number").alias("status"),
    )
    return states.select(
        *ATTEMPT_KEY,
        F.coalesce("name", F.concat(F.lit("stage-"), F.col("stage_id").cast("string"))).alias(
            "name"
        ),
        "status",
    )


def stage_attempt_universe(states: DataFrame, latest_tasks: DataFrame) -> DataFrame:
    """Every attempt seen in stage events or in surviving tasks, with status, name and task count."""
    counts = latest_tasks.groupBy(*ATTEMPT_KEY).agg(F.count("*").alias("task_count"))
    joined = states.join(counts, list(ATTEMPT_KEY), "full_outer")
    return joined.select(
        *ATTEMPT_KEY,
        F.coalesce("name", F.concat(F.lit("stage-"), F.col("stage_id").cast("string"))).alias(
            "name"
        ),
        F.coalesce("status", F.lit("incomplete")).alias("status"),
        F.coalesce("task_count", F.lit(0).cast("bigint")).alias("task_count"),
    )


def choose_stage_attempts(universe: DataFrame) -> DataFrame:
    """The one attempt per stage that the diagnosis uses.

    Eligible attempts have surviving tasks or are still incomplete; among them
    completed beats incomplete beats failed, then the highest attempt id wins.
    A stage without an eligible attempt has no row.
    """
    priority = F.lit(0)
    for status, rank in STATUS_PRIORITY.items():
        priority = F.when(F.col("status") == status, F.lit(rank)).otherwise(priority)
    eligible = universe.filter((F.col("task_count") > 0) | (F.col("status") == "incomplete"))
    best = F.max_by(
        F.struct("stage_attempt_id", "name", "status", "task_count"),
        F.struct(priority, F.col("stage_attempt_id")),
    ).alias("best")
    return eligible.groupBy(*STAGE_KEY).agg(best).select(*STAGE_KEY, "best.*")


def chosen_attempt_tasks(latest_tasks: DataFrame, chosen: DataFrame) -> DataFrame:
    """Surviving tasks of each stage's chosen attempt; tasks of every other attempt are dropped."""
    return latest_tasks.join(chosen.select(*ATTEMPT_KEY), list(ATTEMPT_KEY), "left_semi")


def select_stage(chosen: DataFrame, stage_id: int, event_log: str | None = None) -> DataFrame:
    """Chosen stages with one stage id, optionally in one log.  Emptiness is checked by the caller."""
    picked = chosen.filter(F.col("stage_id") == F.lit(stage_id).cast("bigint"))
    if event_log is not None:
        picked = picked.filter(F.col("event_log") == F.lit(event_log))
    return picked


def task_outcome_counts(outcomes: DataFrame) -> DataFrame:
    """Per stage attempt, task-end events by outcome; the four counts add up to all events."""
    outcome = F.col("outcome")
    return outcomes.groupBy(*ATTEMPT_KEY).agg(
        *[F.count_if(outcome == name).alias(name) for name in ("success", "failed", "killed", "other")]
    )


def stage_retry_summary(
    universe: DataFrame, chosen: DataFrame, task_events: DataFrame, latest_tasks: DataFrame
) -> DataFrame:
    """Per log: attempts, failed attempts, retried stages, stages lost for want of tasks,
    and successful task events hidden by deduplication."""
    per_stage = universe.groupBy(*STAGE_KEY).agg(
        F.count("*").alias("attempts"),
        F.count_if(F.col("status") == "failed").alias("failed"),
    )
    per_stage = per_stage.join(
        chosen.select(*STAGE_KEY, F.lit(True).alias("chosen")), list(STAGE_KEY), "left"
    )
    per_log = per_stage.groupBy("event_log").agg(
        F.sum("attempts").alias("stage_attempts"),
        F.sum("failed").alias("failed_attempts"),
        F.count_if(F.col("attempts") > 1).alias("retried_stages"),
        F.count_if(F.col("chosen").isNull()).alias("lost_stages"),
    )
    events = task_events.groupBy("event_log").agg(F.count("*").alias("events"))
    kept = latest_tasks.groupBy("event_log").agg(F.count("*").alias("kept"))
    hidden = events.join(kept, "event_log", "full_outer").select(
        "event_log",
        (F.coalesce("events", F.lit(0)) - F.coalesce("kept", F.lit(0))).alias(
            "superseded_task_events"
        ),
    )
    return per_log.join(hidden, "event_log", "left").select(
        "event_log",
        F.col("stage_attempts").cast("bigint"),
        F.col("failed_attempts").cast("bigint"),
        F.col("retried_stages").cast("bigint"),
        F.col("lost_stages").cast("bigint"),
        F.coalesce("superseded_task_events", F.lit(0)).cast("bigint").alias(
            "superseded_task_events"
        ),
    )


def stage_summaries(chosen: DataFrame, tasks: DataFrame) -> DataFrame:
    """One row per chosen stage with its tasks nested in task-id order (an empty list when none).

    The nested list holds one stage's tasks, so its size is bounded by the
    stage's task count; use the flat ``tasks`` table for fleet-wide work.
    """
    nested = tasks.groupBy(*STAGE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("task_id", "task_index", "attempt", *METRICS))).alias("tasks")
    )
    empty = F.array().cast(nested.schema["tasks"].dataType)
    return (
        chosen.join(nested, list(STAGE_KEY), "left")
        .select(
            *STAGE_KEY,
            "stage_attempt_id",
            "name",
            "status",
            F.coalesce("tasks", empty).alias("tasks"),
        )
        .orderBy(*STAGE_KEY)
    )


def task_attempts(task_ends: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """One row per task attempt with the ``kept`` columns of its last event, or all of them.

    Events of one log that agree in stage, stage attempt, index and task id
    belong to one task attempt.  Name only what is needed: all of it is sorted
    and shuffled.
    """
    ids = (*TASK_KEY, "task_id")
    kept = kept or [name for name in task_ends.columns if name not in (*ids, "line_number")]
    last = F.max_by(F.struct(*kept), "line_number").alias("last")
    return task_ends.groupBy(*ids).agg(last).select(*ids, "last.*")


def speculative_task_waste(task_ends: DataFrame) -> DataFrame:
    """Per stage, the task time of speculative, killed and successful attempts that another attempt made useless.

    An attempt is wasted if the analysis does not keep it, its task index was
    tried by another attempt as well, and it did not simply fail.
    """
    ids = (*TASK_KEY, "task_id")
    attempts = task_ends.groupBy(*ids).agg(
        F.max_by(F.struct("duration_ms", "speculative", "killed", "succeeded"), "line_number").alias("last"),
        # The attempt number and line of its last success.
        F.max(F.when(F.col("succeeded"), F.struct("attempt", "line_number"))).alias("won"),
    )
    same_task = Window.partitionBy(*TASK_KEY)
    kept = F.max(F.when(F.col("won").isNotNull(), F.struct("won", "task_id"))).over(same_task)["task_id"]
    judged = attempts.select(*ids, "last.*", "won").select(
        *STAGE_KEY,
        "duration_ms",
        "speculative",
        (
            ~F.col("task_id").eqNullSafe(kept)
            & (F.count("*").over(same_task) > 1)
            & (F.col("speculative") | F.col("killed") | F.col("succeeded"))
        ).alias("wasted"),
    )

    def time_of(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("duration_ms")).otherwise(0))

    wasted = F.col("wasted")
    totals = judged.groupBy(*STAGE_KEY).agg(
        F.count("*").alias("attempts"),
        F.sum("duration_ms").alias("task_ms"),
        F.count_if(wasted).alias("wasted_attempts"),
        time_of(wasted).alias("wasted_ms"),
        time_of(wasted & F.col("speculative")).alias("speculative_ms"),
    )
    return totals.withColumn("wasted_share", ratio_or_zero(F.col("wasted_ms"), F.col("task_ms")))


def executor_time_by_host(task_ends: DataFrame) -> DataFrame:
    """Per stage and host, the time, reads and GC of successful task attempts, and the failed ones.

    A host that is slow in every stage points to the machine, not to skewed
    data.  Events without a host count as one host, null.
    """
    succeeded = F.col("succeeded")
    failed = F.col("failed") & ~F.col("killed")

    def total(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)).otherwise(0))

    summed = ("executor_run_time_ms", "jvm_gc_time_ms", "shuffle_read_bytes", "shuffle_read_records")
    attempts = task_attempts(task_ends, ("host", "succeeded", "failed", "killed", "duration_ms", *summed))
    return attempts.groupBy(*STAGE_KEY, "host").agg(
        F.count_if(succeeded).alias("tasks"),
        total("duration_ms", succeeded).alias("task_ms"),
        F.percentile(F.when(succeeded, F.col("duration_ms")), 0.5).alias("median_task_ms"),
        *[total(name, succeeded).alias(name) for name in summed],
        F.count_if(failed).alias("failed_tasks"),
        total("duration_ms", failed).alias("failed_ms"),
    )
