"""Ready-to-run jobs over a folder of event-log tables (``log_files``, ``log_lines``).

Each job takes ``(spark, tables_dir)`` and returns a DataFrame with the
columns its docstring names.  Jobs stage the parsed events as a table under
the session's ``spark.checkpoint.dir`` so that JSON is decoded once, and then
build the rest lazily from that table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.operators import attempts, causes, chains, context, events, executions, profile, rules, slots, summaries, trends
from stagelens.operators.rules import Thresholds
from stagelens.plans.analysis import EventLogAnalysis, read_log_tables, read_parsed
from stagelens.session import input_output_path, output_path
from stagelens.sources import logs
from stagelens.sources.tables import read_if_written, read_table, write_partitions

PARSE_TASKS = "spark.stagelens.parseTasks"
TASK_COLUMNS = (
    "event_log",
    "stage_id",
    "stage_attempt_id",
    "task_index",
    "task_id",
    "attempt",
    *events.METRICS,
)


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the listing (path, size, modification time) of every file under ``paths``.

    Only file metadata is read; the hash changes whenever a file is added,
    removed, rewritten or grows.
    """
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(paths)
        .select(F.xxhash64("path", "length", "modificationTime").alias("h"))
    )
    row = listing.agg(F.sum(F.col("h") % F.lit(1 << 40)).alias("s"), F.count("*").alias("n")).first()
    return f"{row.n}-{row.s}"


def open_logs(
    spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()
) -> EventLogAnalysis:
    """The analysis of the logs in ``tables_dir``, with parsed events, tasks and stage attempts staged once per input.

    They are written under the shared folder at a path named by
    the input's fingerprint, so later jobs on the same, unchanged tables reuse
    them instead of decoding the JSON again.  A staged table counts only once
    its write has committed (``_SUCCESS`` present).

    Lines are parsed where they are read.  For a table stored as one split, set
    ``spark.stagelens.parseTasks`` to deal its lines over so many tasks first.
    """
    log_files, log_lines = read_log_tables(spark, tables_dir)
    tables = [f"{tables_dir}/log_files.parquet", f"{tables_dir}/log_lines.parquet"]
    return _staged(spark, EventLogAnalysis(log_files, _spread(spark, log_lines), thresholds), tables)


def open_session_logs(spark: SparkSession, tables_dir: str) -> EventLogAnalysis:
    """The analysis of ``session_log_lines``, where each path is one whole readable log."""
    return _open_whole_logs(spark, f"{tables_dir}/session_log_lines.parquet")


def open_recurring_logs(spark: SparkSession, tables_dir: str) -> EventLogAnalysis:
    """The analysis of ``recurring_log_lines``, where each path is the whole readable log of one run."""
    return _open_whole_logs(spark, f"{tables_dir}/recurring_log_lines.parquet")


def _open_whole_logs(spark: SparkSession, table: str) -> EventLogAnalysis:
    lines = _spread(spark, spark.read.parquet(table)).withColumnRenamed("path", "event_log")
    parsed = events.parse_lines(lines, kinds=(*events.USED_KINDS, *events.CONTEXT_KINDS, events.QUERY_START))
    return _staged(spark, EventLogAnalysis(None, lines, parsed=parsed), [table])


def _spread(spark: SparkSession, lines: DataFrame) -> DataFrame:
    parse_tasks = spark.conf.get(PARSE_TASKS, None)
    return lines.repartition(int(parse_tasks)) if parse_tasks else lines


def _staged(spark: SparkSession, analysis: EventLogAnalysis, tables: list[str]) -> EventLogAnalysis:
    """The analysis on stored events, latest tasks and stage attempts, which are written if they are missing.

    They lie in a folder named by the fingerprint of ``tables``.  The stage
    attempts are written last, so the folder is complete once they are.
    """
    # Events that an earlier version staged with other fields are not read.
    fields = hashlib.sha256(events.EVENT_SCHEMA.json().encode()).hexdigest()[:8]
    folder = output_path(spark, "staged-logs", f"{input_fingerprint(spark, tables)}-{fields}")
    parsed, tasks, stages = f"{folder}/events", f"{folder}/tasks", f"{folder}/stage-attempts"
    try:
        spark.read.text(f"{stages}/_SUCCESS").collect()
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        analysis.stored_under(folder)
    stored = {"latest_tasks": read_table(spark, tasks), "universe": read_table(spark, stages)}
    return EventLogAnalysis(
        analysis.log_files, analysis.log_lines, analysis.thresholds, read_parsed(spark, parsed), stored
    )


# -- layout and reading ----------------------------------------------------------------------
def read_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All lines of readable logs: event_log, global line_number, path, line."""
    log_files, log_lines = read_log_tables(spark, tables_dir)
    return logs.read_event_logs(log_files, log_lines)


def order_log_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of each rolling log in reading order: event_log, path, segment_index, segment_order."""
    log_files, _ = read_log_tables(spark, tables_dir)
    return logs.order_log_segments(log_files)


def check_log_codecs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each file holding events with its codec and whether it is readable: path, codec, supported."""
    log_files, _ = read_log_tables(spark, tables_dir)
    return logs.check_log_codecs(log_files)


def log_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log: layout, codec, in_progress, segments, lines, accepted."""
    return open_logs(spark, tables_dir).log_catalog()


def audit_log_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every bad line of every readable log with its verdict: event_log, line_number, verdict."""
    return open_logs(spark, tables_dir).audit


def quarantine_bad_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs to reject or partly skip, with reason and offending line; also written for operators."""
    analysis = open_logs(spark, tables_dir)
    path = input_output_path(spark, tables_dir, "quarantine")
    analysis.quarantine.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# -- events and tasks ---------------------------------------------------------------------------
def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good lines of the three used event kinds: event_log, line_number, kind."""
    return open_logs(spark, tables_dir).events.select("event_log", "line_number", "kind")


def successful_task_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-end events of successful attempts with valid ids."""
    return open_logs(spark, tables_dir).successful_task_events


def task_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten metrics of each successful task event, keyed by event_log and line_number."""
    return open_logs(spark, tables_dir).task_metrics


def task_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage attempt, task-end events by outcome: success, failed, killed, other."""
    return attempts.task_outcome_counts(open_logs(spark, tables_dir).task_outcomes)


def latest_task_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One surviving attempt per task index, with task_id, attempt and the ten metrics."""
    return open_logs(spark, tables_dir).latest_tasks.select(*TASK_COLUMNS)


def stage_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids, name and status of every stage-submitted and stage-completed event."""
    return open_logs(spark, tables_dir).stage_events


def stage_attempt_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and name of every stage attempt seen in stage events."""
    return open_logs(spark, tables_dir).states


def stage_attempt_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stage attempt from stage events or surviving tasks, with name, status, task_count."""
    return open_logs(spark, tables_dir).universe


def choose_stage_attempts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attempt each stage's diagnosis uses."""
    return open_logs(spark, tables_dir).chosen


def chosen_attempt_tasks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Surviving tasks of each stage's chosen attempt."""
    return open_logs(spark, tables_dir).chosen_tasks.select(*TASK_COLUMNS)


def stage_retry_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log: attempts, failed attempts, retried and lost stages, superseded task events."""
    a = open_logs(spark, tables_dir)
    return attempts.stage_retry_summary(a.universe, a.chosen, a.successful_task_events, a.latest_tasks)


def select_stage(
    spark: SparkSession, tables_dir: str, stage_id: int = 0, event_log: str | None = None
) -> DataFrame:
    """Chosen stages with one stage id (optionally in one log); fails when none matches."""
    picked = attempts.select_stage(open_logs(spark, tables_dir).chosen, stage_id, event_log)
    if picked.isEmpty():
        raise ValueError(f"no chosen stage with stage id {stage_id}" + (f" in {event_log}" if event_log else ""))
    return picked.select("event_log", "stage_id", "stage_attempt_id", "name", "status")


# -- profile -------------------------------------------------------------------------------------
def stage_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row of unrounded figures per chosen stage."""
    return open_logs(spark, tables_dir).profile.select(*profile.PROFILE_COLUMNS)


def stage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task count and exact 64-bit sums of shuffle, input, run time, GC and spill per chosen stage."""
    return profile.stage_totals(open_logs(spark, tables_dir).profile)


def task_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, p95 (20 tasks or more), maximum and max-to-median task duration per chosen stage."""
    return profile.task_duration_stats(open_logs(spark, tables_dir).profile)


def shuffle_byte_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest task's share of shuffle-read bytes per chosen stage, and against an even split."""
    return profile.shuffle_byte_imbalance(open_logs(spark, tables_dir).profile)


def shuffle_record_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest task's share of shuffle-read records per chosen stage, and against an even split."""
    return profile.shuffle_record_imbalance(open_logs(spark, tables_dir).profile)


def spill_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spilled bytes over input plus shuffle-read bytes per chosen stage."""
    return profile.spill_share(open_logs(spark, tables_dir).profile)


def gc_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GC time over run time for each chosen stage, its slowest task and its worst task."""
    return profile.gc_shares(open_logs(spark, tables_dir).profile)


def slowest_task_per_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest task of each chosen stage, the lowest task id winning ties."""
    return profile.slowest_task_per_stage(open_logs(spark, tables_dir).profile)


def straggler_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each stage's slowest task also holds its most shuffle bytes and records."""
    return profile.straggler_alignment(open_logs(spark, tables_dir).profile)


def heaviest_shuffle_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log, the stage of two or more tasks that read the most shuffle bytes."""
    a = open_logs(spark, tables_dir)
    return profile.heaviest_shuffle_stage(a.profile, a.chosen)


def approx_task_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p95 and p99 task durations per chosen stage, in bounded memory."""
    a = open_logs(spark, tables_dir)
    return profile.approx_task_duration_quantiles(a.chosen_tasks).select(
        "event_log", "stage_id", "task_count", "p50_ms", "p95_ms", "p99_ms"
    )


# -- rules and reports ---------------------------------------------------------------------------
def data_skew_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages firing DATA_SKEW at default thresholds, with the signals that crossed."""
    return rules.data_skew_findings(open_logs(spark, tables_dir).profile)


def spill_pressure_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages firing SPILL_PRESSURE at default thresholds."""
    return rules.spill_pressure_findings(open_logs(spark, tables_dir).profile)


def gc_pressure_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages firing GC_PRESSURE at default thresholds."""
    return rules.gc_pressure_findings(open_logs(spark, tables_dir).profile)


def ranked_diagnosis(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Every finding, numbered within its stage by rank then code."""
    return open_logs(spark, tables_dir, thresholds).ranked


def findings_evidence(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Every finding with its evidence map of rounded figures and thresholds."""
    return rules.findings_evidence(open_logs(spark, tables_dir).profile, thresholds)


def stage_report(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Every chosen stage with its findings and explanations, stages without findings included."""
    return open_logs(spark, tables_dir, thresholds).stage_report()


def log_findings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per log: chosen and diagnosable stages, and stages firing each rule."""
    return open_logs(spark, tables_dir).log_findings_summary()


def fleet_skew_leaderboard(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The k most imbalanced stages firing DATA_SKEW across all logs."""
    return open_logs(spark, tables_dir).fleet_skew_leaderboard(k)


def threshold_sensitivity_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stages flagged by each rule over a grid of threshold settings."""
    return open_logs(spark, tables_dir).threshold_sweep()


def slow_stage_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each log's stages from the slowest on, with the wait for the last task and the fired codes."""
    return open_logs(spark, tables_dir).slow_stage_triage()


def stage_imbalance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Imbalance and max-to-median of each application's stages from run to run."""
    return open_logs(spark, tables_dir).stage_imbalance_trend()


def speculative_task_waste(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage, the task time spent in attempts that another attempt of the same task made useless."""
    return attempts.speculative_task_waste(open_logs(spark, tables_dir).task_ends)


def executor_time_by_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage and host, task time, reads, GC and failures, to tell a slow node from skewed data."""
    return attempts.executor_time_by_host(open_logs(spark, tables_dir).task_ends)


def job_critical_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each job's stages with their slack; those without any lengthened the job."""
    analysis = open_recurring_logs(spark, tables_dir)
    stages = chains.critical_path(context.completed_stages(analysis.events), context.job_stages(context.jobs(analysis.context)))
    names = analysis.chosen.select("event_log", "stage_id", "name")
    return stages.join(names, ["event_log", "stage_id"], "left").select(
        "event_log", "job_id", "stage_id", "name", "duration_ms", "job_ms", "slack_ms", "critical"
    )


def idle_task_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The core time that each stage used, and what stood idle meanwhile and after its last task had begun."""
    analysis = open_logs(spark, tables_dir)
    tried = attempts.task_attempts(analysis.task_ends, ("launch_ms", "finish_ms"))
    return slots.idle_task_slots(tried, context.executors(analysis.context))


def slow_task_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether data, spill or garbage collection best explains each stage's slowest task."""
    return causes.slow_task_causes(open_logs(spark, tables_dir).chosen_tasks)


def failure_root_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed task attempts by reason, error class and the code that threw, with the time they lost."""
    return causes.failure_root_causes(open_logs(spark, tables_dir).events)


def compare_recurring_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage's elapsed time beside that of the same stage, found by its query plan, one run earlier."""
    analysis = open_recurring_logs(spark, tables_dir)
    places = executions.stage_places(analysis.query_starts, context.jobs(analysis.context))
    times = analysis.slow_stage_triage().select("event_log", "stage_id", "wall_ms")
    return executions.compare_runs(context.app_starts(analysis.context), places, times)


def predict_runtime_by_cores(
    spark: SparkSession, tables_dir: str, cores: Sequence[int] = (4, 8, 16, 32, 64)
) -> DataFrame:
    """How long each run of a recurring application would take with other numbers of cores, and how busy they would be."""
    analysis = open_recurring_logs(spark, tables_dir)
    listed = context.job_stages(context.jobs(analysis.context))
    return chains.runtime_by_cores(context.completed_stages(analysis.events), listed, analysis.chosen_tasks, cores)


def stage_slowdown_onsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The runs at which a recurring application's stage turned slow, or recovered."""
    analysis = open_recurring_logs(spark, tables_dir)
    key = ["event_log", "stage_id"]
    names = analysis.chosen.select(*key, F.col("name").alias("stage_name"))
    times = analysis.slow_stage_triage().select(*key, "wall_ms").join(names, key).groupBy("event_log", "stage_name")
    starts = context.app_starts(analysis.context)
    return trends.slowdown_onsets(starts.join(times.agg(F.sum("wall_ms").alias("wall_ms")), "event_log"))


def task_duration_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-duration percentiles per application and day, from one small stored summary per log.

    Only logs that are new or have grown since the last run are summarized.
    """
    analysis = open_logs(spark, tables_dir)
    store = input_output_path(spark, tables_dir, "duration-summaries")
    schema = "app_name string, started_at timestamp, lines bigint, tasks bigint, durations binary, event_log string"
    sizes = analysis.parsed.groupBy("event_log").agg(F.max("line_number").alias("lines"))
    stored = read_if_written(spark, store, schema)
    stale = sizes if stored is None else sizes.join(stored.select("event_log", "lines"), ["event_log", "lines"], "left_anti")
    tasks = analysis.chosen_tasks.join(stale, "event_log", "left_semi")
    fresh = summaries.duration_summaries(tasks).join(context.app_starts(analysis.context), "event_log").join(sizes, "event_log")
    write_partitions(fresh.select("app_name", "started_at", "lines", "tasks", "durations", "event_log"), store, ["event_log"])
    current = spark.read.schema(schema).parquet(store)
    return summaries.duration_rollup(current.join(sizes, ["event_log", "lines"], "left_semi"))


def export_findings_json(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Write findings with evidence as JSON lines and return the rows written."""
    from stagelens.sources.reports import export_findings

    found = rules.findings_evidence(open_logs(spark, tables_dir).profile, thresholds)
    return export_findings(found, input_output_path(spark, tables_dir, "findings-json"))


# -- whole analyzer -------------------------------------------------------------------------
def analyze_event_logs(spark: SparkSession, tables_dir: str, thresholds: Thresholds = Thresholds()) -> DataFrame:
    """Whole analyzer; leaves its tables under the shared folder."""
    from stagelens.plans.analyzer import analyze_event_logs as run

    staged = open_logs(spark, tables_dir)
    out = input_output_path(spark, tables_dir, "analysis")
    return run(staged.log_files, staged.log_lines, out, thresholds, staged)


def analyze_one_stage(
    spark: SparkSession,
    tables_dir: str,
    stage_id: int = 0,
    event_log: str | None = None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """The analyzer's rows for one stage id; fails with a clear error when no log holds it."""
    from stagelens.plans.analyzer import analyze_one_stage as run

    log_files, log_lines = read_log_tables(spark, tables_dir)
    return run(log_files, log_lines, stage_id, event_log, thresholds)


def analyze_log_strict(
    spark: SparkSession, tables_dir: str, event_log: str | None = None, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """One log's stages with findings and evidence; fails on a log with any fault but a cut last line.

    Without ``event_log``, the longest log with a stage to analyze is taken.
    """
    from stagelens.plans.analyzer import analyze_log_strict as run
    from stagelens.plans.analyzer import longest_log

    if event_log is not None:
        return run(EventLogAnalysis(*read_log_tables(spark, tables_dir), thresholds), event_log)
    analysis = open_logs(spark, tables_dir, thresholds)
    return run(analysis, longest_log(analysis))


def fleet_log_tasks_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chosen-attempt tasks written as a table partitioned by log, read back."""
    from stagelens.plans.analyzer import export_fleet_tasks

    a = open_logs(spark, tables_dir)
    path = input_output_path(spark, tables_dir, "fleet-tasks")
    exported = export_fleet_tasks(a.chosen_tasks, a.layouts.select("event_log"), path)
    return exported.select(
        "event_log",
        "stage_id",
        "stage_attempt_id",
        "task_index",
        "task_id",
        "duration_ms",
        "shuffle_read_bytes",
        "shuffle_read_records",
    )


# -- incremental and streaming ------------------------------------------------------------------
def ingest_event_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the durable tasks store up to date with the tables and return its tasks."""
    from stagelens.plans.ingest import ingest_event_logs as run

    log_files, log_lines = read_log_tables(spark, tables_dir)
    return run(log_files, log_lines, input_output_path(spark, tables_dir, "ingest-v5"))


def _log_stream(spark: SparkSession, tables_dir: str):
    from stagelens.streaming.logs import run_log_stream

    log_files, _ = read_log_tables(spark, tables_dir)
    state = input_output_path(spark, tables_dir, "stream-v5")
    # A glob, so the stream source accepts a table stored as one file as well as a folder.
    return run_log_stream(spark, log_files, f"{tables_dir}/log_lines.parquet*", state)


def stream_ingest_task_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest successful task per task key, kept by a streaming job over the log lines."""
    return _log_stream(spark, tables_dir).tasks(spark)


def stream_log_integrity_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bad-line alerts kept by a streaming job over the log lines."""
    return _log_stream(spark, tables_dir).alerts(spark)


def stream_stage_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage's chosen attempt, status, task count and codes, kept by a streaming job."""
    return _log_stream(spark, tables_dir).stages(spark)


def stage_summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each chosen stage with its surviving tasks nested in task-id order."""
    return open_logs(spark, tables_dir).stage_summaries
