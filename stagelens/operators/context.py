"""What an event log says about its application: start, settings, jobs and the job group of each stage.

All functions read decoded events (see ``events.decode_events``) and key
their results by ``event_log``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.functions.columns import as_long
from stagelens.operators import events

TEXT_MAP = "map<string,string>"


def _of_kind(decoded: DataFrame, kind: str) -> DataFrame:
    return decoded.filter(F.col("kind") == kind)


def _property(event: Column, name: str) -> Column:
    return F.from_json(event["Properties"], TEXT_MAP)[name]


def _job_group(event: Column) -> Column:
    return _property(event, "spark.jobGroup.id")


def app_starts(decoded: DataFrame) -> DataFrame:
    """Name and start time of each log's application, from its first start event; logs lacking either have no row."""
    event = F.col("event")
    first = F.min_by(F.struct(event["App Name"].alias("app_name"), event["Timestamp"].alias("at")), "line_number")
    return (
        _of_kind(decoded, events.APP_START)
        .groupBy("event_log")
        .agg(first.alias("first"))
        .select("event_log", "first.app_name", F.timestamp_millis(as_long(F.col("first.at"), None)).alias("started_at"))
        .dropna()
    )


def log_settings(decoded: DataFrame) -> DataFrame:
    """Per log with an environment event: the last one's Spark properties and Java version, and the Spark version."""
    event = F.col("event")

    def last(column: Column, kind: str) -> Column:
        return F.max_by(column, F.when(F.col("kind") == kind, F.col("line_number")))

    return (
        decoded.filter(F.col("kind").isin(events.ENVIRONMENT, events.LOG_START))
        .groupBy("event_log")
        .agg(
            last(F.struct(event["Spark Properties"].alias("properties"), event["JVM Information"].alias("jvm")),
                 events.ENVIRONMENT).alias("environment"),
            last(event["Spark Version"], events.LOG_START).alias("spark_version"),
        )
        .filter(F.col("environment").isNotNull())
        .select(
            "event_log",
            F.coalesce(F.from_json("environment.properties", TEXT_MAP), F.create_map().cast(TEXT_MAP)).alias("properties"),
            F.from_json("environment.jvm", TEXT_MAP)["Java Version"].alias("java_version"),
            "spark_version",
        )
    )


def jobs(decoded: DataFrame) -> DataFrame:
    """Each started job with its line, group, query, stages and submission, and its completion if it ended."""
    event = F.col("event")
    job_id = as_long(event["Job ID"], None).alias("job_id")
    started = _of_kind(decoded, events.JOB_START).select(
        "event_log",
        "line_number",
        job_id,
        _job_group(event).alias("job_group"),
        as_long(_property(event, "spark.sql.execution.id"), None).alias("execution_id"),
        F.from_json(event["Stage IDs"], "array<bigint>").alias("stage_ids"),
        as_long(event["Submission Time"], None).alias("submitted_ms"),
    )
    ended = _of_kind(decoded, events.JOB_END).groupBy("event_log", job_id).agg(
        F.max(as_long(event["Completion Time"], None)).alias("completed_ms"), F.lit(True).alias("ended")
    )
    return started.join(ended, ["event_log", "job_id"], "left")


def stage_job_groups(decoded: DataFrame, started_jobs: DataFrame) -> DataFrame:
    """The job group of each stage: the last one its submissions name, else that of the last job listing it."""
    submitted = events.stage_events(decoded, keep={"job_group": _job_group(F.col("event"))}).select(
        "event_log", "stage_id", "line_number", "job_group", F.lit(None).cast("string").alias("listed_group"),
        F.lit(False).alias("listed"),
    )
    listed = started_jobs.select(
        "event_log", F.explode("stage_ids").alias("stage_id"), "line_number", F.lit(None).cast("string").alias("job_group"),
        F.col("job_group").alias("listed_group"), F.lit(True).alias("listed"),
    )
    line = F.col("line_number")
    own = F.max_by("job_group", F.when(F.col("job_group").isNotNull(), line))
    # A struct keeps a null group of the last job from being passed over.
    last_job = F.max_by(F.struct("listed_group"), F.when(F.col("listed"), line))["listed_group"]
    return submitted.unionByName(listed).groupBy("event_log", "stage_id").agg(F.coalesce(own, last_job).alias("job_group"))


def executors(decoded: DataFrame) -> DataFrame:
    """Each log's executors with their cores, from their first arrival until the next removal (null if there is none)."""
    event = F.col("event")
    seen = decoded.filter(F.col("kind").isin(events.EXECUTOR_ADDED, events.EXECUTOR_REMOVED)).select(
        "event_log",
        "line_number",
        (F.col("kind") == events.EXECUTOR_ADDED).alias("added"),
        event["Executor ID"].alias("executor_id"),
        as_long(event["Timestamp"], None).alias("at_ms"),
        as_long(event["Executor Info"]["Total Cores"]).alias("cores"),
    )
    key = ["event_log", "executor_id"]
    first = seen.filter("added").groupBy(*key).agg(F.min_by(F.struct("at_ms", "cores", "line_number"), "line_number").alias("first"))
    later = F.when(F.col("line_number") > F.col("first.line_number"), F.col("line_number"))
    removed = seen.filter("not added").join(first, key).groupBy(*key).agg(F.min_by("at_ms", later).alias("removed_ms"))
    return first.join(removed, key, "left").select(*key, F.col("first.at_ms").alias("added_ms"), "removed_ms", "first.cores")


def completed_stages(decoded: DataFrame) -> DataFrame:
    """Each completed stage with the time from its first submission to its last completion, and the stages that it reads.

    All completions of a stage count, failed ones included; it needs one that
    names both times.
    """
    info = F.col("event")["Stage Info"]
    began, ended = (as_long(info[f"{name} Time"], None) for name in ("Submission", "Completion"))
    parents = F.coalesce(F.from_json(info["Parent IDs"], "array<bigint>"), F.array().cast("array<bigint>"))
    completions = events.stage_events(
        _of_kind(decoded, events.STAGE_COMPLETED), keep={"began": began, "ended": ended, "parents": parents}
    )
    return (
        completions.groupBy("event_log", "stage_id")
        .agg(
            F.greatest(F.max("ended") - F.min("began"), F.lit(0)).alias("duration_ms"),
            F.array_distinct(F.flatten(F.collect_set("parents"))).alias("parent_ids"),
            F.bool_or(F.col("began").isNotNull() & F.col("ended").isNotNull()).alias("timed"),
        )
        .filter("timed")
        .drop("timed")
    )


def job_stages(started_jobs: DataFrame) -> DataFrame:
    """The job of each listed stage; a stage that several jobs list belongs to the first of them."""
    listed = started_jobs.select("event_log", "job_id", F.explode("stage_ids").alias("stage_id")).filter("job_id is not null")
    return listed.groupBy("event_log", "stage_id").agg(F.min("job_id").alias("job_id"))
