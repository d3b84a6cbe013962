"""What made the slowest task of a stage slow, and what made tasks fail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.functions.columns import as_flag
from stagelens.operators import attempts
from stagelens.operators.events import task_ends

# What a task's time may follow. On equal fits the first one counts.
FACTORS = {
    "shuffle_read_records": F.col,
    "shuffle_read_bytes": F.col,
    "input_bytes": F.col,
    "spill_bytes": lambda _: F.col("spill_memory_bytes") + F.col("spill_disk_bytes"),
    "jvm_gc_time_ms": F.col,
}
LEAST_TASKS = 3


def slow_task_causes(chosen_tasks: DataFrame) -> DataFrame:
    """Per stage of at least three tasks, the factor whose straight line fits the task durations best.

    A factor counts if it varies and the line rises with it.  ``expected_ms``
    is the line's value for the slowest task; what ``max_ms`` exceeds it by
    stays unexplained.  The fits need only sums, which every task of the job
    combines before the shuffle.
    """
    tasks = chosen_tasks.select(
        "event_log",
        "stage_id",
        "task_id",
        F.col("duration_ms").cast("double").alias("duration"),
        *(column(name).cast("double").alias(name) for name, column in FACTORS.items()),
    )
    slowest = F.max_by(F.struct("task_id", *FACTORS), F.struct("duration", -F.col("task_id")))
    fits = [
        F.struct(
            F.regr_slope("duration", name).alias("slope"),
            F.regr_intercept("duration", name).alias("intercept"),
            F.regr_r2("duration", name).alias("r2"),
        ).alias(f"fit_{name}")
        for name in FACTORS
    ]
    stages = (
        tasks.groupBy("event_log", "stage_id")
        .agg(F.count("*").alias("tasks"), F.max("duration").alias("longest"), slowest.alias("slowest"), *fits)
        .filter(F.col("tasks") >= LEAST_TASKS)
    )
    counting = F.array(
        *(
            F.when(
                F.col(f"fit_{name}.slope") > 0,
                F.struct(
                    F.round(F.col(f"fit_{name}.r2"), 6).alias("fit"),
                    F.lit(-place).alias("order"),
                    F.lit(name).alias("factor"),
                    F.col(f"fit_{name}.r2").alias("r2"),
                    (F.col(f"fit_{name}.intercept") + F.col(f"fit_{name}.slope") * F.col("slowest")[name]).alias("expected_ms"),
                ),
            )
            for place, name in enumerate(FACTORS)
        )
    )
    return stages.withColumn("best", F.array_max(counting)).select(
        "event_log",
        "stage_id",
        F.col("slowest.task_id").alias("slowest_task_id"),
        F.col("longest").cast("bigint").alias("max_ms"),
        F.col("best.factor").alias("best_factor"),
        "best.r2",
        "best.expected_ms",
    )


# The first frame of a stack trace, and the line number at its end, which changes with every release.
FIRST_FRAME = r"(?m)^\s*at (.*\S)"
FRAME_LINE = r":\d+\)$"


def failure_root_causes(events: DataFrame) -> DataFrame:
    """Failed task attempts grouped by reason, error class and the code that threw, with the time they lost.

    Killed attempts don't count.  ``top_frame`` leaves out the line number.
    What an event does not tell is null, which forms a group of its own.
    Counts are summed per stage first, so that a frequent cause stays small.
    """
    end, info = F.col("event")["Task End Reason"], F.col("event")["Task Info"]
    lost = as_flag(info["Failed"]) & ~as_flag(info["Killed"])
    frame = F.nullif(F.regexp_extract(end["Full Stack Trace"], FIRST_FRAME, 1), F.lit(""))
    cause = {"reason": end["Reason"], "error_class": end["Class Name"], "top_frame": F.regexp_replace(frame, FRAME_LINE, ")")}
    # Only failures carry their cause through the shuffle.
    ends = task_ends(events, keep={name: F.when(lost, column) for name, column in cause.items()})
    failed = attempts.task_attempts(ends, ("failed", "killed", "duration_ms", *cause)).filter("failed and not killed")
    stages = failed.groupBy(*cause, "event_log", "stage_id").agg(F.count("*").alias("failures"), F.sum("duration_ms").alias("lost_ms"))
    return stages.groupBy(*cause).agg(
        F.sum("failures").alias("failures"),
        F.count_distinct("event_log").alias("logs"),
        F.count("*").alias("stages"),
        F.sum("lost_ms").alias("lost_ms"),
    )
