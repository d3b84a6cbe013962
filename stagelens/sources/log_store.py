"""A durable per-log result store: each rewrite adds one version of the logs that it covers.

Incremental and streaming jobs recompute only the logs whose input changed and
add their rows as a new version, one Parquet partition for all of them, so the
number of files does not grow with the number of logs.  Readers keep each
log's rows of its newest version.  Besides its results, a rewritten log gets
one marker row (``_live = false``), so a log whose results vanish (it turned
corrupt, or its files went away) is emptied without deleting anything.

Writing the same log again leaves the same content, which is what makes a job
that stopped midway safe to run again.  Every ``MOST_VERSIONS`` rewrites, the
live rows are gathered in one version and the older ones emptied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.sources.tables import read_if_written, write_partitions

PARTITION = "log_group"
GROUPS = 64
VERSION = "_version"
MOST_VERSIONS = 50


def log_group(event_log: Column) -> Column:
    """One of ``GROUPS`` partitions for a log's staged lines, so that a few logs are found without reading all."""
    return F.pmod(F.xxhash64(event_log), F.lit(GROUPS)).cast("int")


def grouped_by_log(rows: DataFrame) -> DataFrame:
    """``rows`` dealt by their partition, where Spark splits the large ones over several tasks."""
    return rows.hint("rebalance", F.col(PARTITION))


def newest_lines(rows: DataFrame, version: str) -> DataFrame:
    """Parsed lines as ``path``, ``line_number``, ``bad``, ``kind`` and ``event``, each line as its newest version.

    Only files with lines of several versions have to be gathered by line; all
    others pass as they are.  ``max_by`` collapses copies before the shuffle,
    however many there are.
    """
    columns = ("path", "line_number", "bad", "kind", "event")
    files = rows.groupBy("path").agg((F.min(version) < F.max(version)).alias("rewritten"))
    again = F.broadcast(files.where("rewritten").select("path"))
    newest = F.max_by(F.struct("bad", "kind", "event"), version).alias("newest")
    gathered = rows.join(again, "path", "left_semi").groupBy("path", "line_number").agg(newest)
    return rows.join(again, "path", "left_anti").select(*columns).unionByName(gathered.select("path", "line_number", "newest.*"))


def replace_logs(results: DataFrame, logs: DataFrame, path: str) -> None:
    """Replace the stored rows of every log in ``logs`` (one ``event_log`` column) with ``results``.

    ``results`` may omit logs entirely; those logs end up empty.
    """
    stored = read_if_written(results.sparkSession, path)
    versions = [] if stored is None else sorted(r[0] for r in stored.where("event_log is not null").select(VERSION).distinct().collect())
    version = max(versions, default=0) + 1
    _add_version(results, logs, path, version)
    if len(versions) >= MOST_VERSIONS:
        stored = results.sparkSession.read.parquet(path)
        covered = stored.where("event_log is not null").select("event_log")
        _add_version(read_logs_store(results.sparkSession, path), covered, path, version + 1)
        # The gathered version is complete, so the older ones can go: a row without a log takes their place.
        emptied = stored.limit(0).unionByName(
            results.sparkSession.createDataFrame([(v,) for v in (*versions, version)], f"{VERSION} int"), allowMissingColumns=True
        )
        write_partitions(emptied.fillna(False, ["_live"]), path, [VERSION])


def _add_version(results: DataFrame, logs: DataFrame, path: str, version: int) -> None:
    markers = logs.select("event_log").distinct().withColumn("_live", F.lit(False))
    rows = results.withColumn("_live", F.lit(True)).unionByName(markers, allowMissingColumns=True)
    write_partitions(rows.withColumn(VERSION, F.lit(version)), path, [VERSION])


def read_logs_store(spark: SparkSession, path: str) -> DataFrame:
    """The live rows of a store written by :func:`replace_logs`."""
    stored = spark.read.parquet(path)
    newest = stored.where("not _live and event_log is not null").groupBy("event_log").agg(F.max(VERSION).alias(VERSION))
    return stored.where("_live").join(newest, ["event_log", VERSION], "left_semi").drop("_live", VERSION)
