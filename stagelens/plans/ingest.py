"""Incremental loading of event logs into a durable tasks table.

Each run compares the current listing and line counts with the manifest of
what was loaded before and decides per file:

* new file: parse every line;
* grown file (more lines, not smaller, and its earlier lines hash the same as
  when they were loaded): parse only from the last line seen before, which
  may have been a cut line that is now complete;
* otherwise changed file: start a new generation and parse it whole;
* vanished file: its log is recomputed without it.

Parsed lines are stored as narrow rows partitioned by group of logs and run, so no
line is decoded twice.  The logs touched in a run are then recomputed from
their stored rows (current generation, newest copy of each line) and replaced
in the stored ``tasks`` and ``stage_attempts`` tables.  Each run writes a plan
first and a manifest of its own last; only the newest complete manifest
counts.  After a stop, the next run ignores the rows of the stopped one and
rebuilds the logs in its plan.  Logs rejected by their layout or as corrupt are
stored empty.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.operators import events
from stagelens.plans.analysis import EventLogAnalysis
from stagelens.sources import logs
from stagelens.sources.log_store import PARTITION, grouped_by_log, log_group, newest_lines, read_logs_store, replace_logs
from stagelens.sources.tables import read_if_written, write_partitions, write_table

TASK_COLUMNS = (
    "event_log", "stage_id", "stage_attempt_id", "task_index", "task_id", "attempt",
    "duration_ms", "executor_run_time_ms", "jvm_gc_time_ms", "shuffle_read_bytes",
    "shuffle_read_records", "shuffle_write_bytes", "spill_memory_bytes", "spill_disk_bytes",
    "input_bytes", "input_records",
)
RUNS_SCHEMA = "run bigint, step string"
STATE_COLUMNS = ("event_log", "path", "size_bytes", "modified_at", "lines", "rows")


def file_states(log_files: DataFrame, log_lines: DataFrame) -> DataFrame:
    """Per listed file: its log, size, modification time and line count (0 for unread files)."""
    catalog = logs.file_catalog(log_files).select("path", "event_log")
    counts = log_lines.groupBy("path").agg(
        F.max("line_number").alias("lines"), F.count("*").alias("rows")
    )
    return (
        log_files.select("path", "size_bytes", "modified_at")
        .join(catalog, "path")
        .join(counts, "path", "left")
        .select(
            "event_log", "path", "size_bytes", "modified_at",
            F.coalesce("lines", F.lit(0)).alias("lines"),
            F.coalesce("rows", F.lit(0)).alias("rows"),
        )
    )


def prefix_hashes(log_lines: DataFrame, limits: DataFrame) -> DataFrame:
    """Per file in ``limits`` (``path``, ``upto``): a hash of its lines numbered below ``upto``.

    Reads the text but decodes no JSON; equal hashes mean the earlier lines are
    unchanged, so a longer file was only appended to.
    """
    rows = log_lines.join(F.broadcast(limits), "path").filter(F.col("line_number") < F.col("upto"))
    return rows.groupBy("path").agg(
        F.sum(F.xxhash64("line_number", "line") % F.lit(1 << 40)).alias("prefix_hash")
    )


def load_plan(current: DataFrame, loaded: DataFrame | None, log_lines: DataFrame, run: int) -> DataFrame:
    """Per file that needs work: ``event_log``, ``path``, ``gen``, ``parse_from`` (null when vanished)
    and ``prefix_hash`` (of its lines before the last, for the next run's append check).

    A new or rewritten file starts the generation ``run``, which no earlier rows can belong to."""
    now = current.select(*STATE_COLUMNS)
    if loaded is None:
        todo = now.select("event_log", "path", "lines", F.lit(run).cast("bigint").alias("gen"),
                          F.lit(1).cast("bigint").alias("parse_from"))
    else:
        before = loaded.select(*[F.col(c).alias(f"old_{c}") for c in (*STATE_COLUMNS, "gen", "prefix_hash")])
        both = now.join(before, now.path == before.old_path, "full_outer")
        same = F.lit(True)
        for c in ("size_bytes", "modified_at", "lines", "rows", "event_log"):
            same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
        longer = (F.col("lines") > F.col("old_lines")) & (F.col("size_bytes") >= F.col("old_size_bytes"))
        changed = both.filter(F.col("path").isNull() | F.col("old_path").isNull() | ~same)
        # A longer file counts as grown only if its earlier lines are exactly those loaded before.
        candidates = changed.filter(longer).select("path", F.col("old_lines").alias("upto"))
        still = prefix_hashes(log_lines, candidates).withColumnRenamed("prefix_hash", "now_hash")
        changed = changed.join(still, "path", "left")
        grown = longer & F.col("now_hash").eqNullSafe(F.col("old_prefix_hash"))
        todo = changed.select(
            F.coalesce("event_log", "old_event_log").alias("event_log"),
            F.coalesce("path", "old_path").alias("path"),
            "lines",
            F.when(grown, F.col("old_gen")).otherwise(F.lit(run)).cast("bigint").alias("gen"),
            F.when(F.col("path").isNull(), F.lit(None))
            .when(F.col("old_path").isNull(), F.lit(1))
            .when(grown, F.greatest(F.col("old_lines"), F.lit(1)))
            .otherwise(F.lit(1))
            .cast("bigint")
            .alias("parse_from"),
        )
    hashes = prefix_hashes(
        log_lines, todo.filter(F.col("parse_from").isNotNull()).select("path", F.col("lines").alias("upto"))
    )
    return todo.join(hashes, "path", "left").select(
        "event_log", "path", "gen", "parse_from", F.coalesce("prefix_hash", F.lit(0)).alias("prefix_hash")
    )


def record_step(spark: SparkSession, store: str, run: int, step: str) -> None:
    """Note that ``run`` has reached ``step``; the note is one file, so it is there whole or not at all."""
    note = spark.createDataFrame([(run, step)], RUNS_SCHEMA)
    note.coalesce(1).write.mode("append").parquet(f"{store}/runs")


def runs_at(spark: SparkSession, store: str, step: str) -> set[int]:
    """The runs that reached ``step``."""
    notes = read_if_written(spark, f"{store}/runs", RUNS_SCHEMA)
    return set() if notes is None else {r.run for r in notes.where(F.col("step") == step).collect()}


def ingest_event_logs(log_files: DataFrame, log_lines: DataFrame, store: str) -> DataFrame:
    """Bring the store at ``store`` up to date with the current tables; return the stored tasks."""
    spark = log_files.sparkSession
    current = file_states(log_files, log_lines)
    finished = runs_at(spark, store, "loaded")
    last = max(finished, default=0)
    loaded = spark.read.parquet(f"{store}/manifests/run-{last}") if finished else None
    stopped = sorted(runs_at(spark, store, "planned") - finished)
    run = max(time.time_ns(), *(r + 1 for r in (last, *stopped)))
    write_table(load_plan(current, loaded, log_lines, run), f"{store}/plans/run-{run}")
    record_step(spark, store, run, "planned")
    plan = spark.read.parquet(f"{store}/plans/run-{run}")
    # Runs stopped since then may have replaced results already, so their logs are rebuilt too.
    plans = spark.read.parquet(*(f"{store}/plans/run-{r}" for r in (*stopped, run) if r > last))
    changed = plans.select("event_log").distinct()
    generations = plan.select("path", "gen", "prefix_hash")
    if loaded is not None:
        kept = loaded.join(plan, "path", "left_anti").select("path", "gen", "prefix_hash")
        generations = generations.unionByName(kept)
    if not changed.isEmpty():
        todo = plan.filter(F.col("parse_from").isNotNull())
        fresh = log_lines.join(F.broadcast(todo.select("path", "gen", "parse_from")), "path").filter(
            F.col("line_number") >= F.col("parse_from")
        ).withColumn("event_log", logs.log_of(F.col("path")))
        parsed = events.parse_lines(fresh, keep=("path", "gen")).select(
            "path", "gen", "line_number", "bad", "kind", "event",
            log_group(F.col("event_log")).alias(PARTITION), F.lit(run).cast("bigint").alias("run"),
        )
        write_partitions(grouped_by_log(parsed), f"{store}/parsed", [PARTITION, "run"])

        stored = spark.read.schema(parsed.schema).parquet(f"{store}/parsed")
        # Rows that a stopped run left behind belong to no finished state of their file.
        stored = stored.where(~F.col("run").isin(stopped)) if stopped else stored
        _recompute(log_files, current, stored.join(generations.select("path", "gen"), ["path", "gen"]), changed, store)
    manifest = current.join(generations, "path").select(*STATE_COLUMNS, "gen", "prefix_hash")
    write_table(manifest, f"{store}/manifests/run-{run}")
    record_step(spark, store, run, "loaded")
    return read_ingested_tasks(spark, store)


def _recompute(log_files: DataFrame, current: DataFrame, stored: DataFrame, changed: DataFrame, store: str) -> None:
    """Rebuild the changed logs' tasks and stage attempts from their stored parsed rows."""
    spark = log_files.sparkSession
    keys = F.broadcast(changed.select(log_group(F.col("event_log")).alias(PARTITION)).distinct())
    rows = newest_lines(stored.join(keys, PARTITION, "left_semi"), "run")
    catalog = logs.file_catalog(log_files).join(changed, "event_log", "left_semi")
    lengths = current.select("path", F.col("lines").alias("line_number"))
    parsed = logs.number_parsed_lines(rows, catalog, lengths)
    files = log_files.join(catalog.select("path"), "path", "left_semi")
    no_lines = spark.createDataFrame([], "path string, line_number bigint, line string")
    analysis = EventLogAnalysis(files, no_lines, parsed=parsed).stored_under(f"{store}/recomputed")
    replace_logs(analysis.latest_tasks.select(*TASK_COLUMNS), changed, f"{store}/tasks")
    replace_logs(analysis.universe, changed, f"{store}/stage_attempts")


def read_ingested_tasks(spark: SparkSession, store: str) -> DataFrame:
    """The stored tasks: one row per surviving task attempt of every accepted log."""
    if read_if_written(spark, f"{store}/tasks") is None:
        schema = ", ".join(f"{c} {'string' if c == 'event_log' else 'bigint'}" for c in TASK_COLUMNS)
        return spark.createDataFrame([], schema)
    return read_logs_store(spark, f"{store}/tasks").select(*TASK_COLUMNS)


def read_ingested_stage_attempts(spark: SparkSession, store: str) -> DataFrame:
    return read_logs_store(spark, f"{store}/stage_attempts")
