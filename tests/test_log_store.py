"""The store of results per log: newest rows count, and its files don't grow with the number of logs."""

import tempfile
import time

from pyspark.sql import functions as F

from stagelens.functions.columns import file_name
from stagelens.operators.attempts import task_attempts
from stagelens.plans.ingest import prefix_hashes
from stagelens.sources import log_store
from stagelens.sources.log_store import newest_lines, read_logs_store, replace_logs
from stagelens.sources.logs import read_event_logs
from tests.test_logs import FILES_SCHEMA, LINES_SCHEMA, odd_logs


def replaced(spark, path, rows, logs):
    replace_logs(spark.createDataFrame(rows, "event_log string, n long"), spark.createDataFrame([(x,) for x in logs], "event_log string"), path)
    return sorted(tuple(r) for r in read_logs_store(spark, path).select("event_log", "n").collect())


def test_rewritten_logs_show_their_newest_rows_also_once_versions_are_gathered(spark, monkeypatch):
    monkeypatch.setattr(log_store, "MOST_VERSIONS", 2)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    assert replaced(spark, path, [("a", 1), ("a", 2), ("b", 1)], ["a", "b"]) == [("a", 1), ("a", 2), ("b", 1)]
    assert replaced(spark, path, [("a", 3)], ["a"]) == [("a", 3), ("b", 1)]
    assert replaced(spark, path, [], ["b"]) == [("a", 3)]
    assert spark.read.parquet(path).where("_live").count() == 1
    assert replaced(spark, path, [("b", 5)], ["b"]) == [("a", 3), ("b", 5)]


def test_many_logs_share_the_files_of_one_rewrite(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    logs = [f"log-{i}" for i in range(200)]
    assert len(replaced(spark, path, [(x, 1) for x in logs], logs)) == 200
    assert len(spark.read.parquet(path).inputFiles()) < 50


def test_log_text_is_not_shuffled_to_be_numbered(spark):
    files, lines = odd_logs()
    numbered = read_event_logs(spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA))
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan.splitlines()[1]


def test_task_attempts_hold_only_the_columns_asked_for(spark):
    ends = spark.sql("select 'a' event_log, 0L stage_id, 0L stage_attempt_id, 0L task_index, 7L task_id, n line_number, n * 10 finish_ms, 'h' host from range(3) t(n)")
    attempts = task_attempts(ends, ("finish_ms",))
    assert attempts.columns[-1] == "finish_ms" and "host" not in attempts.columns
    assert [r.finish_ms for r in attempts.collect()] == [20]


def test_long_paths_are_split_in_linear_time(spark):
    path = spark.range(1).select(F.concat(F.lit("/"), F.repeat(F.lit("a"), 300_000), F.lit("/events_1_app")).alias("path"))
    began = time.monotonic()
    assert path.select(file_name(F.col("path"))).first()[0] == "events_1_app"
    assert time.monotonic() - began < 10


def test_only_lines_of_rewritten_files_are_gathered(spark):
    rows = [("a", 1, 1, "x"), ("a", 2, 2, "new"), ("a", 2, 1, "old"), ("b", 1, 1, "y"), ("b", 1, 1, "y")]
    stored = spark.createDataFrame(rows, "path string, line_number long, epoch long, kind string").selectExpr("*", "false bad", "kind event")
    newest = newest_lines(stored, "epoch").select("path", "line_number", "event").collect()
    # The file stored once passes as it is, copies included.
    assert sorted(map(tuple, newest)) == [("a", 1, "x"), ("a", 2, "new"), ("b", 1, "y"), ("b", 1, "y")]


def test_log_text_is_not_shuffled_to_be_hashed(spark):
    _, lines = odd_logs()
    limits = spark.createDataFrame([(lines[0][0], 3)], "path string, upto long")
    plan = prefix_hashes(spark.createDataFrame(lines, LINES_SCHEMA), limits)._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
