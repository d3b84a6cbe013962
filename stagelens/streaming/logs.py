"""Structured Streaming over event-log lines that arrive in any order, late, or again.

The stream is ``log_lines`` rows (``path``, ``line_number``, ``line``).  Each
micro-batch is handled in ``foreachBatch``:

1. its lines are parsed once and staged as narrow rows, together with each
   file's highest line number seen in the batch, in tables partitioned by group
   of logs and epoch; a replayed epoch overwrites its own partitions, so a restart
   from the checkpoint never duplicates a line;
2. the logs it touched are recomputed from their staged rows: global line
   numbers come from the staged line counts in segment order, then the batch
   operators (audit, latest attempts, chosen stages, findings) run on the
   narrow rows, so every result is independent of arrival order and no line
   is decoded twice;
3. those logs' rows are replaced in the output stores: ``tasks``,
   ``alerts`` (bad lines with a provisional or final verdict) and ``stages``
   (chosen attempt, status, task count and codes).

A line's log follows from its path, so lines may arrive before their file is
listed.  They are staged at once; the log's results appear when a later start
finds it in the listing.

Intermediate results follow the lines seen so far: a bad line counts as
truncated while it is the last non-blank line seen, and a stage's findings
can be withdrawn when a later event changes its chosen attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stagelens.operators import events
from stagelens.operators.rules import Thresholds
from stagelens.plans.analysis import EventLogAnalysis
from stagelens.sources import logs
from stagelens.sources.log_store import PARTITION, grouped_by_log, log_group, newest_lines, read_logs_store, replace_logs
from stagelens.sources.tables import read_if_written, read_table, write_partitions, write_table

LINES_SCHEMA = "path string, line_number bigint, line string"
STAGED_WITH = ("path", PARTITION, "epoch")

TASK_COLUMNS = (
    "event_log", "stage_id", "stage_attempt_id", "task_index", "task_id", "attempt",
    "duration_ms", "shuffle_read_bytes", "shuffle_read_records",
)


class LogStream:
    """Keeps per-log task, alert and stage-finding tables current as log lines arrive."""

    def __init__(self, log_files: DataFrame, state_dir: str, thresholds: Thresholds = Thresholds()):
        self.log_files = log_files
        self.state_dir = state_dir.rstrip("/")
        self.thresholds = thresholds
        self.catalog = logs.file_catalog(log_files)

    # -- paths ----------------------------------------------------------------------------
    @property
    def checkpoint_path(self) -> str:
        return f"{self.state_dir}/checkpoint"

    def output(self, name: str) -> str:
        return f"{self.state_dir}/{name}"

    def _stage(self, df: DataFrame, name: str) -> None:
        write_partitions(grouped_by_log(df), self.output(name), [PARTITION, "epoch"])

    # -- the micro-batch ------------------------------------------------------------------
    def process_batch(self, batch: DataFrame, epoch_id: int) -> None:
        """Stage every line of the batch, listed or not, and rebuild the logs that it touched."""
        if batch.isEmpty():
            return
        self._stage(events.parse_lines(_placed(batch, epoch_id), keep=STAGED_WITH), "staged_events")
        lengths = batch.groupBy("path").agg(F.max("line_number").alias("line_number"))
        self._stage(_placed(lengths, epoch_id), "staged_counts")
        staged = batch.sparkSession.read.parquet(self.output("staged_counts"))
        self.rebuild(staged.where(F.col("epoch") == epoch_id).select("event_log").distinct())

    def rebuild(self, touched: DataFrame) -> None:
        """Recompute the results of the ``touched`` logs from their staged lines and the current listing."""
        spark = touched.sparkSession
        keys = F.broadcast(touched.select(log_group(F.col("event_log")).alias(PARTITION)).distinct())
        catalog = self.catalog.join(touched, "event_log", "left_semi")
        empty_lines = spark.createDataFrame([], LINES_SCHEMA)
        staged_schema = events.parse_lines(_placed(empty_lines, 0), keep=STAGED_WITH).schema
        staged = spark.read.schema(staged_schema).parquet(self.output("staged_events"))
        lengths = spark.read.parquet(self.output("staged_counts")).join(keys, PARTITION, "left_semi")
        # A line seen in several epochs (a replay, or a cut line written again in full) counts once.
        rows = staged.join(keys, PARTITION, "left_semi").join(F.broadcast(touched), "event_log", "left_semi")
        parsed = logs.number_parsed_lines(newest_lines(rows, "epoch"), catalog, lengths)
        files = self.log_files.join(catalog.select("path"), "path", "left_semi")
        # Three results are built from these rows, so their newest copies are gathered only once.
        analysis = EventLogAnalysis(files, empty_lines, self.thresholds, parsed).stored_under(self.output("rebuilt"))
        replace_logs(analysis.latest_tasks.select(*TASK_COLUMNS), touched, self.output("tasks"))
        replace_logs(analysis.audit.distinct(), touched, self.output("alerts"))
        verdicts = analysis.stage_verdicts().select(
            "event_log", "stage_id", "stage_attempt_id", "status", "task_count", "codes"
        )
        replace_logs(verdicts, touched, self.output("stages"))
        listings = self._listings().join(touched, "event_log", "left_semi")
        replace_logs(listings, touched, self.output("listings"))

    def _listings(self) -> DataFrame:
        """Per listed log, how many files it has and a hash of their paths."""
        return self.catalog.groupBy("event_log").agg(
            F.count("*").alias("files"), F.bit_xor(F.xxhash64("path")).alias("paths_hash")
        )

    def catch_up(self, spark: SparkSession) -> None:
        """Rebuild the logs whose files were listed, or left the listing, after their lines arrived."""
        if read_if_written(spark, self.output("listings")) is None:
            return
        used = read_logs_store(spark, self.output("listings")).select("event_log", F.struct("files", "paths_hash").alias("used"))
        now = self._listings().select("event_log", F.struct("files", "paths_hash").alias("now"))
        changed = now.join(used, "event_log", "full_outer").where(~F.col("now").eqNullSafe(F.col("used")))
        write_table(changed.select("event_log"), self.output("relisted"))
        relisted = read_table(spark, self.output("relisted"))
        if not relisted.isEmpty():
            self.rebuild(relisted)

    # -- running ----------------------------------------------------------------------------
    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the streaming query over a streaming DataFrame of log lines."""
        self.catch_up(lines.sparkSession)
        writer = lines.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.checkpoint_path
        )
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def tasks(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "tasks", TASK_COLUMNS)

    def alerts(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "alerts", ("event_log", "line_number", "verdict"))

    def stages(self, spark: SparkSession) -> DataFrame:
        return self._read(
            spark, "stages", ("event_log", "stage_id", "stage_attempt_id", "status", "task_count", "codes")
        )

    def _read(self, spark: SparkSession, name: str, columns) -> DataFrame:
        if read_if_written(spark, self.output(name)) is not None:
            return read_logs_store(spark, self.output(name)).select(*columns)
        empty = {
            "tasks": ", ".join(f"{c} {'string' if c == 'event_log' else 'bigint'}" for c in columns),
            "alerts": "event_log string, line_number bigint, verdict string",
            "stages": "event_log string, stage_id bigint, stage_attempt_id bigint, status string, "
                      "task_count bigint, codes array<string>",
        }[name]
        return spark.createDataFrame([], empty)


def _placed(lines: DataFrame, epoch_id: int) -> DataFrame:
    """Lines with their log, which the path alone tells, and the partitions that they are staged in."""
    log = logs.log_of(F.col("path"))
    return lines.withColumns({"event_log": log, PARTITION: log_group(log), "epoch": F.lit(epoch_id).cast("bigint")})


def stream_lines(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines stored as Parquet files under ``source``, read as a stream."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_log_stream(
    spark: SparkSession, log_files: DataFrame, source: str, state_dir: str
) -> LogStream:
    """Process every line available under ``source`` and stop; rerunning resumes from the checkpoint."""
    stream = LogStream(log_files, state_dir)
    query = stream.start(stream_lines(spark, source), available_now=True)
    query.awaitTermination()
    return stream
