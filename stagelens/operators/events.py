"""Decode event-log lines and project the events of stages and tasks.

Every non-blank line is parsed once with one narrow schema.  Leaf values are
decoded as text and cast afterwards, so an odd value in one field cannot void
the whole event.  A line is *bad* when it is not a JSON object: it does not
parse, parses to a non-object (null, array, number, string), or carries text
after the closing brace.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagelens.functions.columns import as_flag, as_long

TASK_END = "SparkListenerTaskEnd"
STAGE_SUBMITTED = "SparkListenerStageSubmitted"
STAGE_COMPLETED = "SparkListenerStageCompleted"
USED_KINDS = (TASK_END, STAGE_SUBMITTED, STAGE_COMPLETED)

# Events about the application itself: its start, settings, jobs and executors (see ``operators.context``).
LOG_START = "SparkListenerLogStart"
APP_START = "SparkListenerApplicationStart"
ENVIRONMENT = "SparkListenerEnvironmentUpdate"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
EXECUTOR_ADDED = "SparkListenerExecutorAdded"
EXECUTOR_REMOVED = "SparkListenerExecutorRemoved"
CONTEXT_KINDS = (LOG_START, APP_START, ENVIRONMENT, JOB_START, JOB_END, EXECUTOR_ADDED, EXECUTOR_REMOVED)

# The start of a query, with its physical plan (see ``operators.executions``).
QUERY_START = "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart"


def _text_struct(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# The fields of a listener event that the analysis reads; all others are skipped by the parser.
EVENT_SCHEMA = T.StructType(
    [
        T.StructField("Event", T.StringType()),
        T.StructField("Stage ID", T.StringType()),
        T.StructField("Stage Attempt ID", T.StringType()),
        T.StructField("Task End Reason", _text_struct("Reason", "Class Name", "Full Stack Trace")),
        T.StructField(
            "Task Info",
            _text_struct(
                "Task ID", "Index", "Attempt", "Launch Time", "Finish Time", "Failed", "Killed", "Speculative", "Host"
            ),
        ),
        T.StructField(
            "Task Metrics",
            T.StructType(
                [
                    T.StructField("Executor Run Time", T.StringType()),
                    T.StructField("JVM GC Time", T.StringType()),
                    T.StructField("Memory Bytes Spilled", T.StringType()),
                    T.StructField("Disk Bytes Spilled", T.StringType()),
                    T.StructField(
                        "Shuffle Read Metrics",
                        _text_struct("Remote Bytes Read", "Local Bytes Read", "Total Records Read"),
                    ),
                    T.StructField("Shuffle Write Metrics", _text_struct("Shuffle Bytes Written")),
                    T.StructField("Input Metrics", _text_struct("Bytes Read", "Records Read")),
                ]
            ),
        ),
        T.StructField(
            "Stage Info",
            _text_struct(
                "Stage ID", "Stage Attempt ID", "Stage Name", "Failure Reason", "Parent IDs", "Submission Time", "Completion Time"
            ),
        ),
        # Objects and lists of the application's events stay JSON text until a report needs them.
        *_text_struct(
            "App Name",
            "Timestamp",
            "Spark Version",
            "Spark Properties",
            "JVM Information",
            "Job ID",
            "Stage IDs",
            "Submission Time",
            "Completion Time",
            "Properties",
            "Executor ID",
            "executionId",
            "sparkPlanInfo",
        ).fields,
        T.StructField("Executor Info", _text_struct("Total Cores")),
    ]
)

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
}


def is_blank(line: Column) -> Column:
    """True for empty lines and lines of white space only (Unicode white space included)."""
    return line.rlike(r"(?U)^\s*$")


def parse_lines(lines: DataFrame, keep: tuple[str, ...] = (), kinds: tuple[str, ...] = USED_KINDS) -> DataFrame:
    """Parse every non-blank line of ``read_event_logs`` output once.

    Returns ``event_log``, ``line_number``, the ``keep`` columns, ``bad`` and
    ``kind`` (the event type of good lines of one of ``kinds``, else null)
    and ``event`` (the decoded fields, kept only for those kinds).
    Blank lines are dropped: they are never bad and carry nothing.
    """
    # Most lines are a bare object, and trimming text costs more than decoding it.
    line, trimmed = F.col("line"), F.regexp_replace("line", r"(?U)^\s+|\s+$", "")
    line = F.when(line.startswith("{") & line.endswith("}"), line).otherwise(trimmed)
    # Read as a list, a line with anything after its object is an error or gives several events.
    events = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(EVENT_SCHEMA), JSON_OPTIONS)
    parsed = lines.filter(F.col("line").startswith("{") | ~is_blank(F.col("line"))).select(
        "event_log",
        "line_number",
        *keep,
        events.alias("events"),
        (line.startswith("{") & line.endswith("}")).alias("enclosed"),
    )
    event = F.get("events", F.lit(0))
    good = F.col("enclosed") & F.coalesce(F.size("events") == 1, F.lit(False))
    kind = F.when(good & event["Event"].isin(*kinds), event["Event"])
    return parsed.select(
        "event_log",
        "line_number",
        *keep,
        (~good).alias("bad"),
        kind.alias("kind"),
        F.when(kind.isNotNull(), event).alias("event"),
    )


def audit_log_integrity(parsed: DataFrame) -> DataFrame:
    """Every bad line, judged ``truncated`` if it is the last non-blank line of its log, else ``corrupt``.

    A cut line that ends an earlier segment is corruption, because later
    segments follow it.  The per-log maximum is a combinable aggregate, so even
    a log holding a third of all lines costs one partial aggregate per task.
    """
    last = parsed.groupBy("event_log").agg(F.max("line_number").alias("last_line"))
    return (
        parsed.filter("bad")
        .select("event_log", "line_number")
        .join(last, "event_log")
        .select(
            "event_log",
            "line_number",
            F.when(F.col("line_number") == F.col("last_line"), F.lit("truncated"))
            .otherwise(F.lit("corrupt"))
            .alias("verdict"),
        )
    )


def decode_events(parsed: DataFrame, rejected_logs: DataFrame, kinds: tuple[str, ...] = USED_KINDS) -> DataFrame:
    """Good lines of the given kinds, outside logs rejected as corrupt.

    ``rejected_logs`` has one ``event_log`` column; it is small (one row per
    bad log), so the anti join is broadcast at run time.
    """
    return parsed.filter(F.col("kind").isin(*kinds)).join(rejected_logs, "event_log", "left_anti")


def of_stage(parsed: DataFrame, stage_id: int) -> DataFrame:
    """Every parsed line, but only events of one stage id keep what they say."""
    event = F.col("event")
    task = as_long(event["Stage ID"], -1)
    stage = F.when(F.col("kind") == TASK_END, task).otherwise(F.coalesce(as_long(event["Stage Info"]["Stage ID"], None), task))
    kept = F.col("kind").isin(*USED_KINDS) & (stage == stage_id)
    return parsed.select("event_log", "line_number", "bad", *[F.when(kept, F.col(name)).alias(name) for name in ("kind", "event")])


def _task_ids(event: Column) -> dict[str, Column]:
    info = event["Task Info"]
    return {
        "stage_id": as_long(event["Stage ID"], -1),
        "stage_attempt_id": as_long(event["Stage Attempt ID"], 0),
        "task_id": as_long(info["Task ID"], -1),
        "task_index": as_long(info["Index"], -1),
        "attempt": as_long(info["Attempt"], 0),
    }


def _is_success(event: Column) -> Column:
    info = event["Task Info"]
    return (
        F.coalesce(event["Task End Reason"]["Reason"] == F.lit("Success"), F.lit(False))
        & ~as_flag(info["Failed"])
        & ~as_flag(info["Killed"])
    )


def task_outcomes(events: DataFrame) -> DataFrame:
    """Every task-end event with its ids (defaults applied) and its outcome.

    Outcome is ``killed`` when Killed is true, ``failed`` when Failed is true,
    ``success`` when the event is kept by :func:`successful_task_events`, else ``other``.
    """
    event = F.col("event")
    ids = _task_ids(event)
    valid = (ids["stage_id"] >= 0) & (ids["task_id"] >= 0) & (ids["task_index"] >= 0)
    info = event["Task Info"]
    outcome = (
        F.when(as_flag(info["Killed"]), F.lit("killed"))
        .when(as_flag(info["Failed"]), F.lit("failed"))
        .when(_is_success(event) & valid, F.lit("success"))
        .otherwise(F.lit("other"))
    )
    return events.filter(F.col("kind") == TASK_END).select(
        "event_log", "line_number", *[c.alias(n) for n, c in ids.items()], outcome.alias("outcome")
    )


def successful_task_events(events: DataFrame) -> DataFrame:
    """Task-end events of successful attempts with non-negative stage id, task id and index."""
    return task_outcomes(events).filter(F.col("outcome") == "success").drop("outcome")


def _task_span(event: Column) -> dict[str, Column]:
    """When a task began and ended; an end that is missing or before the launch counts as the launch."""
    launch = as_long(event["Task Info"]["Launch Time"], 0)
    finish = as_long(event["Task Info"]["Finish Time"], 0)
    return {"launch_ms": launch, "finish_ms": F.when(finish == 0, launch).otherwise(F.greatest(finish, launch))}


def _metric_columns(event: Column) -> dict[str, Column]:
    metrics = event["Task Metrics"]
    span = _task_span(event)
    shuffle = metrics["Shuffle Read Metrics"]
    return {
        "duration_ms": span["finish_ms"] - span["launch_ms"],
        "executor_run_time_ms": as_long(metrics["Executor Run Time"]),
        "jvm_gc_time_ms": as_long(metrics["JVM GC Time"]),
        "shuffle_read_bytes": as_long(shuffle["Remote Bytes Read"])
        + as_long(shuffle["Local Bytes Read"]),
        "shuffle_read_records": as_long(shuffle["Total Records Read"]),
        "shuffle_write_bytes": as_long(metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]),
        "spill_memory_bytes": as_long(metrics["Memory Bytes Spilled"]),
        "spill_disk_bytes": as_long(metrics["Disk Bytes Spilled"]),
        "input_bytes": as_long(metrics["Input Metrics"]["Bytes Read"]),
        "input_records": as_long(metrics["Input Metrics"]["Records Read"]),
    }


METRICS = (
    "duration_ms",
    "executor_run_time_ms",
    "jvm_gc_time_ms",
    "shuffle_read_bytes",
    "shuffle_read_records",
    "shuffle_write_bytes",
    "spill_memory_bytes",
    "spill_disk_bytes",
    "input_bytes",
    "input_records",
)


def task_metrics(events: DataFrame) -> DataFrame:
    """The ten metrics of each successful task event; missing fields and sections give 0."""
    event = F.col("event")
    ids = _task_ids(event)
    valid = (ids["stage_id"] >= 0) & (ids["task_id"] >= 0) & (ids["task_index"] >= 0)
    return events.filter((F.col("kind") == TASK_END) & _is_success(event) & valid).select(
        "event_log", "line_number", *[c.alias(n) for n, c in _metric_columns(event).items()]
    )


def successful_tasks(events: DataFrame) -> DataFrame:
    """Ids, metrics, launch and finish of each successful task event in one projection (no join needed)."""
    return task_ends(events).filter("succeeded").drop("succeeded", "failed", "killed", "speculative", "host")


def task_ends(events: DataFrame, keep: dict[str, Column] = {}) -> DataFrame:
    """Every task-end event with valid ids, whatever its outcome, with its host, flags, span and metrics.

    ``keep`` adds columns read from the event.
    """
    event = F.col("event")
    info = event["Task Info"]
    ids = _task_ids(event)
    valid = (ids["stage_id"] >= 0) & (ids["task_id"] >= 0) & (ids["task_index"] >= 0)
    columns = {
        **ids,
        "host": info["Host"],
        "succeeded": _is_success(event),
        "failed": as_flag(info["Failed"]),
        "killed": as_flag(info["Killed"]),
        "speculative": as_flag(info["Speculative"]),
        **_task_span(event),
        **_metric_columns(event),
        **keep,
    }
    return events.filter((F.col("kind") == TASK_END) & valid).select(
        "event_log", "line_number", *[c.alias(n) for n, c in columns.items()]
    )


def stage_events(events: DataFrame, keep: dict[str, Column] = {}) -> DataFrame:
    """Ids, name and resulting status of every stage-submitted and stage-completed event.

    Ids come from ``Stage Info``, then the top level, then -1 and 0; a stage
    event with id -1 is kept.  A submission leaves the attempt incomplete and
    names it; a completion is completed unless it carries a non-empty failure
    reason, and its name is ignored.  ``keep`` adds columns read from the event.
    """
    event = F.col("event")
    info = event["Stage Info"]
    submitted = F.col("kind") == STAGE_SUBMITTED
    reason = info["Failure Reason"]
    return events.filter(F.col("kind").isin(STAGE_SUBMITTED, STAGE_COMPLETED)).select(
        "event_log",
        "line_number",
        "kind",
        F.coalesce(as_long(info["Stage ID"], None), as_long(event["Stage ID"], -1)).alias(
            "stage_id"
        ),
        F.coalesce(
            as_long(info["Stage Attempt ID"], None), as_long(event["Stage Attempt ID"], 0)
        ).alias("stage_attempt_id"),
        F.when(submitted, info["Stage Name"]).alias("name"),
        F.when(submitted, F.lit("incomplete"))
        .when(reason.isNull() | (reason == F.lit("")), F.lit("completed"))
        .otherwise(F.lit("failed"))
        .alias("status"),
        *[column.alias(name) for name, column in keep.items()],
    )
