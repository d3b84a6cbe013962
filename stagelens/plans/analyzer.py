"""The whole analyzer as a job that leaves its tables behind for operators.

:func:`analyze_event_logs` reads every log, rebuilds each stage's chosen
attempt and tasks, diagnoses it and reports every stage with its findings.
Each step writes a table under ``out_dir`` and the next step reads that
table, so lineage stays short and a lost executor costs one step, not the
whole job.
"""

from __future__ import annotations

import logging
from uuid import uuid4

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stagelens.operators import attempts, events, profile, rules
from stagelens.operators.events import METRICS
from stagelens.operators.rules import Thresholds
from stagelens.plans.analysis import EventLogAnalysis
from stagelens.session import output_path
from stagelens.sources import logs
from stagelens.sources.tables import read_table, write_partitions, write_table

log = logging.getLogger(__name__)

STAGE_KEY = ["event_log", "stage_id"]
RESULT_COLUMNS = (
    "event_log",
    "stage_id",
    "stage_attempt_id",
    "name",
    "status",
    "task_count",
    "codes",
)


def analyze_event_logs(
    log_files: DataFrame,
    log_lines: DataFrame,
    out_dir: str,
    thresholds: Thresholds = Thresholds(),
    staged: EventLogAnalysis | None = None,
) -> DataFrame:
    """Run the analyzer and return one row per chosen stage of every accepted log.

    ``staged`` is an analysis of the same logs whose parsed events are already
    stored (see ``EventLogAnalysis.materialized``); without it the parsed
    events are written to ``out_dir/parsed_events`` first.

    Writes ``quarantine``, ``tasks``, ``stage_attempts``,
    ``stages`` (the chosen attempts) and ``findings`` (with rank, position,
    explanation and evidence) under ``out_dir``.  Returns ``event_log``,
    ``stage_id``, ``stage_attempt_id``, ``name``, ``status``, ``task_count``
    and ``codes`` (fired codes in report order; empty when none fire).
    """
    spark = log_files.sparkSession
    if staged is None:
        analysis = EventLogAnalysis(log_files, log_lines, thresholds).materialized(
            f"{out_dir}/parsed_events"
        )
    else:
        analysis = staged.with_thresholds(thresholds)
    write_table(analysis.quarantine, f"{out_dir}/quarantine")

    write_table(analysis.latest_tasks, f"{out_dir}/tasks")
    tasks = read_table(spark, f"{out_dir}/tasks")

    universe = attempts.stage_attempt_universe(analysis.states, tasks)
    write_table(universe, f"{out_dir}/stage_attempts")
    stage_attempts = read_table(spark, f"{out_dir}/stage_attempts")

    write_table(attempts.choose_stage_attempts(stage_attempts), f"{out_dir}/stages")
    stages = read_table(spark, f"{out_dir}/stages")

    stage_profile = profile.stage_profile(attempts.chosen_attempt_tasks(tasks, stages))
    write_table(rules.findings(stage_profile, thresholds), f"{out_dir}/findings")
    found = read_table(spark, f"{out_dir}/findings")
    return stage_results(stages, found)


def stage_results(stages: DataFrame, found: DataFrame) -> DataFrame:
    """Chosen stages joined with their fired codes, ordered by position within each stage."""
    codes = found.groupBy(*STAGE_KEY).agg(
        F.sort_array(F.collect_list(F.struct("position", "code"))).alias("ranked")
    )
    return stages.join(codes, STAGE_KEY, "left").select(
        *STAGE_KEY,
        "stage_attempt_id",
        "name",
        "status",
        "task_count",
        F.coalesce(
            F.transform("ranked", lambda r: r["code"]), F.array().cast("array<string>")
        ).alias("codes"),
    )


def analyze_one_stage(
    log_files: DataFrame,
    log_lines: DataFrame,
    stage_id: int,
    event_log: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """The analyzer's rows for one stage id (optionally in one log); fails when there are none.

    Attempt choice and statuses are those of the full analysis: a stage's
    attempts depend only on that stage's events.  Lines are parsed once and
    held by the executors meanwhile.  The rows are stored under the shared
    folder; without any, nothing is written.
    """
    spark = log_files.sparkSession
    analysis = EventLogAnalysis(log_files, log_lines, thresholds)
    if event_log is not None:
        analysis = analysis.only(event_log)
    parsed = events.of_stage(analysis.parsed, stage_id).persist(StorageLevel.DISK_ONLY)
    try:
        # Held as a whole first; steps that start together would each parse the lines.
        parsed.count()
        verdicts = EventLogAnalysis(log_files, log_lines, thresholds, parsed).stage_verdicts()
        picked = attempts.select_stage(verdicts, stage_id, event_log).select(*RESULT_COLUMNS)
        if picked.isEmpty():
            where = f" in {event_log}" if event_log else ""
            raise ValueError(f"No stage data was found for stage {stage_id}{where}.")
        path = output_path(spark, "one-stage", uuid4().hex)
        write_table(picked, path)
    finally:
        parsed.unpersist()
    return read_table(spark, path)


def analyze_logs_by_path(
    spark: SparkSession, path: str, stage_id: int | None = None, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """The stages of the event logs at ``path``: one log file, one rolling directory, or a folder of logs.

    Returns the columns of :func:`analyze_event_logs`, of one stage id only
    if ``stage_id`` is given.  Fails when the logs cannot all be read, naming
    the file, when a rolling directory has no segments, and when there is no
    log or no such stage.  Spark does not list empty files, so a rolling
    directory with nothing but an empty status file counts as no log.  A corrupt log gives no rows, and a cut last line is
    skipped.  Lines and parsed events are stored once under the shared folder.
    """
    log_files, log_lines = logs.read_log_folder(spark, path)
    unreadable = logs.check_log_codecs(log_files).filter("not supported").first()
    if unreadable:
        raise ValueError(f"{unreadable.path} is compressed with {unreadable.codec}, which cannot be read.")
    empty = logs.order_log_segments(log_files).filter("path is null").first()
    if empty:
        raise ValueError(f"{empty.event_log} holds no segments.")
    if log_files.isEmpty():
        raise ValueError(f"{path} holds no event log.")
    folder = output_path(spark, "logs-by-path", uuid4().hex)
    write_table(log_lines, f"{folder}/lines")
    analysis = EventLogAnalysis(log_files, read_table(spark, f"{folder}/lines"), thresholds).materialized(f"{folder}/events")
    verdicts = analysis.stage_verdicts().select(*RESULT_COLUMNS)
    if stage_id is None:
        return verdicts
    picked = attempts.select_stage(verdicts, stage_id)
    if picked.isEmpty():
        raise ValueError(f"No stage data was found for stage {stage_id} in {path}.")
    return picked


def analyze_log_strict(analysis: EventLogAnalysis, event_log: str) -> DataFrame:
    """The stages of one log with their findings and evidence, or an error that says why it can't be trusted.

    Fails when the log is not listed, cannot be read, holds a corrupt line
    (the error names the first) or has no stage.  A cut last line, as a
    crashed application leaves it, only gives a warning.  Faults in other
    logs do not matter, and nothing is written.
    """
    one = analysis.only(event_log)
    if one.layouts.isEmpty():
        raise ValueError(f"{event_log} is not a listed event log.")
    problem = one.quarantine.first()
    if problem and problem.reason == "truncated":
        log.warning("%s: line %d is cut off and was skipped", event_log, problem.line_number)
    elif problem and problem.reason == "corrupt":
        raise ValueError(f"{event_log}: line {problem.line_number} is corrupt.")
    elif problem:
        raise ValueError(f"{event_log} cannot be read: {problem.reason}.")
    if one.chosen.isEmpty():
        raise ValueError(f"{event_log} holds no stage to analyze.")
    return one.stage_findings().drop("event_log")


def longest_log(analysis: EventLogAnalysis) -> str:
    """The log with the most lines among those with a stage to analyze, the smallest name on ties."""
    analyzed = analysis.log_catalog().join(analysis.chosen, "event_log", "left_semi")
    longest = analyzed.orderBy(F.desc("lines"), "event_log").first()
    if longest is None:
        raise ValueError("No event log holds a stage to analyze.")
    return longest.event_log


FLEET_TASK_SCHEMA = T.StructType(
    [
        T.StructField("stage_id", T.LongType()),
        T.StructField("stage_attempt_id", T.LongType()),
        T.StructField("task_index", T.LongType()),
        T.StructField("task_id", T.LongType()),
        T.StructField("attempt", T.LongType()),
        *[T.StructField(m, T.LongType()) for m in METRICS],
        T.StructField("event_log", T.StringType()),
    ]
)


def export_fleet_tasks(chosen_tasks: DataFrame, covered: DataFrame, path: str) -> DataFrame:
    """Write chosen-attempt tasks partitioned by log, replacing only the ``covered`` logs.

    A covered log without tasks, as when it turned corrupt, keeps none of its
    earlier rows: each covered log gets one row without a stage, which marks
    its partition as rewritten and is left out when the table is read back.

    Rows are range-partitioned on (log, stage, task index): every writer gets
    an even share even when one log holds most tasks, and each log lands in a
    few contiguous files sorted by stage, so Parquet statistics let a reader
    skip to one stage while the partition folder skips to one log.  Returns
    the table read back.
    """
    tasks = chosen_tasks.select(*FLEET_TASK_SCHEMA.fieldNames())
    marked = tasks.unionByName(covered.select("event_log").distinct(), allowMissingColumns=True)
    ordered = marked.repartitionByRange("event_log", "stage_id", "task_index").sortWithinPartitions(
        "event_log", "stage_id", "task_index"
    )
    write_partitions(ordered, path, ["event_log"])
    stored = chosen_tasks.sparkSession.read.schema(FLEET_TASK_SCHEMA).parquet(path)
    # Other logs' partitions stay as earlier runs left them; return the logs this run covered.
    return stored.where(F.col("stage_id").isNotNull()).join(covered, "event_log", "left_semi")
