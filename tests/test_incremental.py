"""Incremental ingest and the streaming jobs converge to the batch answer."""

import json
import random
import tempfile
from datetime import datetime, timedelta

import pytest

from stagelens.plans import ingest
from stagelens.plans.analysis import EventLogAnalysis
from stagelens.plans.ingest import ingest_event_logs
from stagelens.sources import log_store
from stagelens.streaming.logs import LogStream, run_log_stream, stream_lines
from tests.test_logs import FILES_SCHEMA, LINES_SCHEMA, odd_logs

TASK_KEY = ("event_log", "stage_id", "stage_attempt_id", "task_index")


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


def batch_answer(spark, files, lines):
    a = EventLogAnalysis(spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA))
    return a


def test_stream_converges_whatever_the_arrival_order(spark):
    files, lines = odd_logs()
    shuffled = lines[:]
    random.Random(7).shuffle(shuffled)
    source = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    state = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log_files = spark.createDataFrame(files, FILES_SCHEMA)
    chunks = [shuffled[i::4] for i in range(4)]

    def run():
        stream = LogStream(log_files, state)
        stream.start(stream_lines(spark, source, max_files_per_trigger=1)).awaitTermination()
        return stream

    for i, chunk in enumerate(chunks[:2]):
        spark.createDataFrame(chunk, LINES_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
    run()  # stops after the first half, as if the job were stopped
    for i, chunk in enumerate(chunks[2:], start=2):
        spark.createDataFrame(chunk, LINES_SCHEMA).coalesce(1).write.parquet(f"{source}/part={i}")
    # A replayed chunk (the same rows arriving again) must not change anything.
    spark.createDataFrame(chunks[0], LINES_SCHEMA).coalesce(1).write.parquet(f"{source}/part=9")
    stream = run()  # resumes from the checkpoint and reads only the new files

    want = batch_answer(spark, files, lines)
    cols = TASK_KEY + ("task_id", "attempt", "duration_ms", "shuffle_read_bytes")
    assert as_set(stream.tasks(spark), cols) == as_set(want.latest_tasks, cols)
    alert_cols = ("event_log", "line_number", "verdict")
    assert as_set(stream.alerts(spark), alert_cols) == as_set(want.audit, alert_cols)
    stage_cols = ("event_log", "stage_id", "stage_attempt_id", "status", "task_count")
    got = {tuple(r[c] for c in stage_cols) + (tuple(r.codes),) for r in stream.stages(spark).collect()}
    expected = {tuple(r[c] for c in stage_cols) + (tuple(r.codes),) for r in want.stage_verdicts().collect()}
    assert got == expected


def test_ingest_handles_growth_corruption_and_reruns(spark):
    files, lines = odd_logs()
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log_files = spark.createDataFrame(files, FILES_SCHEMA)
    # First run sees only the first half of every file, as if the logs were still being written.
    half = [r for r in lines if r[1] <= 8]
    first = ingest_event_logs(log_files, spark.createDataFrame(half, LINES_SCHEMA), store)
    cols = TASK_KEY + ("task_id", "attempt", "duration_ms", "shuffle_read_bytes", "jvm_gc_time_ms")
    assert as_set(first, cols) == as_set(batch_answer(spark, files, half).latest_tasks, cols)
    # The logs grow (a cut line is completed, a corrupt line appears); the store follows.
    grown = ingest_event_logs(log_files, spark.createDataFrame(lines, LINES_SCHEMA), store)
    want = as_set(batch_answer(spark, files, lines).latest_tasks, cols)
    assert as_set(grown, cols) == want
    # Running again with no new input changes nothing.
    again = ingest_event_logs(log_files, spark.createDataFrame(lines, LINES_SCHEMA), store)
    assert as_set(again, cols) == want
    assert again.count() == len(want)


def ended(task, stage=0):
    """A task-end line made up for the test."""
    return json.dumps({
        "Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": 0,
        "Task End Reason": {"Reason": "Success"},
        "Task Info": {"Task ID": task, "Index": task, "Attempt": 0, "Launch Time": 10, "Finish Time": 30},
        "Task Metrics": {"Executor Run Time": 20},
    })


def tables(spark, contents, when=0):
    """The listing and the lines of files given as a dict from path to lines."""
    at = datetime(2024, 1, 1) + timedelta(hours=when)
    files = [(path, sum(map(len, lines)), at) for path, lines in contents.items()]
    rows = [(path, i, line) for path, lines in contents.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, LINES_SCHEMA)


def tasks_of(stored):
    return sorted((r.event_log, r.task_index) for r in stored.collect())


def test_stream_shows_a_log_that_is_listed_after_its_lines_arrived(spark):
    source, state = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(2))
    both = {"/logs/a": [ended(0)], "/logs/b": [ended(0), ended(1)]}
    listed, lines = tables(spark, both)
    lines.coalesce(1).write.mode("append").parquet(source)
    early = run_log_stream(spark, listed.where("path = '/logs/a'"), source, state)
    assert tasks_of(early.tasks(spark)) == [("/logs/a", 0)]
    late = run_log_stream(spark, listed, source, state)
    assert tasks_of(late.tasks(spark)) == [("/logs/a", 0), ("/logs/b", 0), ("/logs/b", 1)]
    gone = run_log_stream(spark, listed.where("path = '/logs/b'"), source, state)
    assert tasks_of(gone.tasks(spark)) == [("/logs/b", 0), ("/logs/b", 1)]


def test_stream_and_ingest_leave_out_rolling_logs_with_an_unreadable_segment(spark):
    folder = "/logs/eventlog_v2_app"
    files, lines = tables(spark, {f"{folder}/events_1_app": [ended(0)], f"{folder}/events_2_app.lz4": [], "/logs/a": [ended(3)]})
    source, state, store = (tempfile.mkdtemp(prefix="run-", dir="/tmp") for _ in range(3))
    lines.write.mode("append").parquet(source)
    assert tasks_of(run_log_stream(spark, files, source, state).tasks(spark)) == [("/logs/a", 3)]
    assert tasks_of(ingest_event_logs(files, lines, store)) == [("/logs/a", 3)]


def test_ingest_forgets_a_log_that_vanished_and_came_back_shorter(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    other = {"/logs/b": [ended(0)]}
    ingest_event_logs(*tables(spark, other | {"/logs/a": [ended(i) for i in range(6)]}), store)
    assert tasks_of(ingest_event_logs(*tables(spark, other), store)) == [("/logs/b", 0)]
    back = ingest_event_logs(*tables(spark, other | {"/logs/a": [ended(0)]}, when=1), store)
    assert tasks_of(back) == [("/logs/a", 0), ("/logs/b", 0)]


def test_ingest_recovers_from_a_stop_before_any_write(spark, monkeypatch):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    before = {"/logs/a": [ended(0), ended(1)]}
    ingest_event_logs(*tables(spark, before), store)

    def stopping(write, stop_at):
        def stopped(df, path, *rest):
            if stop_at in path:
                raise KeyboardInterrupt
            write(df, path, *rest)
        return stopped

    for hour, stop_at in enumerate(["/parsed", "/tasks", "/stage_attempts", "/manifests/"], 1):
        with monkeypatch.context() as patch:
            for module, name in ((ingest, "write_table"), (ingest, "write_partitions"), (log_store, "write_partitions")):
                patch.setattr(module, name, stopping(getattr(module, name), stop_at))
            with pytest.raises(KeyboardInterrupt):
                ingest_event_logs(*tables(spark, {"/logs/a": [ended(i) for i in range(5)]}, when=hour), store)
        # The file is again as it was before the stopped run.
        assert tasks_of(ingest_event_logs(*tables(spark, before), store)) == [("/logs/a", 0), ("/logs/a", 1)]
    # It grows by less than the stopped runs saw.
    grown = ingest_event_logs(*tables(spark, {"/logs/a": [ended(0), ended(1), ended(7)]}, when=9), store)
    assert tasks_of(grown) == [("/logs/a", 0), ("/logs/a", 1), ("/logs/a", 7)]


def test_ingest_parses_only_new_lines_of_grown_files(spark):
    files, lines = odd_logs()
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    log_files = spark.createDataFrame(files, FILES_SCHEMA)
    ingest_event_logs(log_files, spark.createDataFrame([r for r in lines if r[1] <= 20], LINES_SCHEMA), store)
    first = spark.read.parquet(f"{store}/parsed").count()
    ingest_event_logs(log_files, spark.createDataFrame(lines, LINES_SCHEMA), store)
    second = spark.read.parquet(f"{store}/parsed").count() - first
    longer = [r for r in lines if r[1] >= 20]
    # Only lines from the last one seen before (it may have been cut) are parsed again.
    assert second <= sum(1 for r in longer if r[2].strip())
    # A rewritten file (same line count, new content) is parsed whole in a new generation.
    rewritten = [(p, n, t.replace('"Executor Run Time": 900', '"Executor Run Time": 901')) for p, n, t in lines]
    files2 = [(p, s + 1, m) for p, s, m in files]
    got = ingest_event_logs(spark.createDataFrame(files2, FILES_SCHEMA), spark.createDataFrame(rewritten, LINES_SCHEMA), store)
    want = batch_answer(spark, files2, rewritten).latest_tasks
    cols = TASK_KEY + ("executor_run_time_ms", "attempt")
    assert as_set(got, cols) == as_set(want, cols)


def test_ingest_follows_tables_replaced_under_the_same_paths(spark, data_dir):
    from stagelens.plans.analysis import read_log_tables

    store = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    cols = TASK_KEY + ("task_id", "attempt", "duration_ms", "shuffle_read_bytes", "input_records")
    for folder in ("sf0.01", "sf0.001", "sf0.01"):
        log_files, log_lines = read_log_tables(spark, str(data_dir / folder))
        got = ingest_event_logs(log_files, log_lines, store)
        want = EventLogAnalysis(log_files, log_lines).latest_tasks
        assert as_set(got, cols) == as_set(want, cols)
        assert got.count() == want.count()
