"""Event-log analysis against the brute-force model, on hand-built odd logs and the given tables."""

import json
import math

import pytest
from pyspark.sql import functions as F

from stagelens.operators import attempts, events
from stagelens.plans.analysis import EventLogAnalysis
from stagelens.sources import logs
from tests import model

FILES_SCHEMA = "path string, size_bytes bigint, modified_at timestamp"
LINES_SCHEMA = "path string, line_number bigint, line string"


def task_end(stage, index, attempt=0, task_id=None, reason="Success", launch=1000, finish=2000,
             gc=0, run=900, remote=100, local=0, records=10, failed=False, killed=False, stage_attempt=0,
             **extra):
    info = {"Task ID": task_id if task_id is not None else stage * 1000 + index * 10 + attempt,
            "Index": index, "Attempt": attempt, "Launch Time": launch, "Finish Time": finish,
            "Failed": failed, "Killed": killed}
    metrics = {"Executor Run Time": run, "JVM GC Time": gc,
               "Shuffle Read Metrics": {"Remote Bytes Read": remote, "Local Bytes Read": local,
                                        "Total Records Read": records},
               "Input Metrics": {"Bytes Read": 0, "Records Read": 0}}
    event = {"Event": "SparkListenerTaskEnd", "Stage ID": stage, "Stage Attempt ID": stage_attempt,
             "Task End Reason": {"Reason": reason} if reason is not None else None,
             "Task Info": info, "Task Metrics": metrics}
    event.update(extra)
    return json.dumps(event)


def stage_event(kind, stage, attempt=0, name=None, failure=None):
    info = {"Stage ID": stage, "Stage Attempt ID": attempt}
    if name is not None:
        info["Stage Name"] = name
    if failure is not None:
        info["Failure Reason"] = failure
    return json.dumps({"Event": f"SparkListenerStage{kind}", "Stage Info": info})


def odd_logs():
    """Made-up event logs covering the awkward cases the analyzer must handle."""
    files, lines = [], []

    def add(path, rows):
        files.append((path, 100, None))
        lines.extend((path, i + 1, text) for i, text in enumerate(rows))

    # Rolling log: segment 10 must come after segment 2; a late resubmission reopens stage 0.
    roll = "/logs/a/eventlog_v2_app-1"
    add(f"{roll}/events_2_app-1", [stage_event("Submitted", 0, name="first"),
                                   *[task_end(0, i, launch=0, finish=100 + i) for i in range(30)],
                                   task_end(0, 0, launch=0, finish=9000, attempt=0, task_id=999),
                                   stage_event("Completed", 0)])
    add(f"{roll}/events_10_app-1", [stage_event("Submitted", 0, name="again"), "", "   "])
    files.append((f"{roll}/appstatus_app-1", 0, None))
    # Directory with only a status file, and unreadable codecs.
    files.append(("/logs/a/eventlog_v2_app-2/appstatus_app-2", 0, None))
    files.append(("/logs/a/app-3.lz4", 10, None))
    files.append(("/logs/a/eventlog_v2_app-4/events_1_app-4.SNAPPY", 10, None))
    # Truncated log: cut last line followed by blanks; tasks with odd values.
    add("/logs/b/app-5.inprogress", [
        stage_event("Submitted", 1, name="odd values"),
        task_end(1, 0, reason=None),
        task_end(1, 1, failed=True),
        task_end(1, 2, killed=True),
        task_end(1, -1),
        task_end(1, 3, finish=0),
        task_end(1, 4, launch=5000, finish=10),
        task_end(1, 5, remote=2**40, local=2**33),
        json.dumps({"Event": "SparkListenerTaskEnd", "Stage ID": "1", "Task End Reason": {"Reason": "Success"},
                    "Task Info": {"Task ID": "77", "Index": 6, "Launch Time": 10, "Finish Time": 7.9e3},
                    "Task Metrics": None}),
        task_end(1, 7, attempt=1, finish=3000), task_end(1, 7, attempt=1, finish=4000),
        task_end(1, 8, attempt=2), task_end(1, 8, attempt=3, failed=True),
        '{"Event":"SparkListenerTaskEnd","Stage ID":1,"Task',
        "", "\t",
    ])
    # Corrupt logs: non-object JSON mid-log, and a cut line ending an earlier segment.
    add("/logs/c/app-6", [stage_event("Submitted", 0), "[]", "null", task_end(0, 0), "7", task_end(0, 1)])
    add("/logs/c/eventlog_v2_app-7/events_1_app-7", [task_end(0, 0), '{"Event":"Spark'])
    add("/logs/c/eventlog_v2_app-7/events_2_app-7", [task_end(0, 1)])
    # Stage attempt choice, two apps sharing stage ids.
    add("/logs/d/app-8", [
        stage_event("Submitted", 0, 0, "s0"), task_end(0, 0), task_end(0, 1),
        stage_event("Completed", 0, 0, failure="fetch failed"),
        stage_event("Submitted", 0, 1, "s0 retry"), task_end(0, 1, stage_attempt=1),
        stage_event("Completed", 0, 1),
        stage_event("Submitted", 1, 0), stage_event("Completed", 1, 0),
        task_end(2, 0, stage_attempt=0), task_end(2, 1, stage_attempt=0),
        stage_event("Completed", 2, 0, failure="x"), stage_event("Submitted", 2, 1),
        stage_event("Submitted", 3, 0), stage_event("Completed", 3, 0, failure="x"),
        task_end(3, 0), task_end(4, 0), task_end(4, 1, gc=800, launch=0, finish=50000),
    ])
    add("/logs/d/app-9", [stage_event("Submitted", 0, 0, "other app"), task_end(0, 0), task_end(0, 1)])
    return files, lines


@pytest.fixture(scope="module")
def odd(spark):
    files, lines = odd_logs()
    return (
        spark.createDataFrame(files, FILES_SCHEMA),
        spark.createDataFrame(lines, LINES_SCHEMA),
        [dict(path=p) for p, _, _ in files],
        [dict(path=p, line_number=n, line=t) for p, n, t in lines],
    )


def compare_with_model(spark, log_files, log_lines, files, lines):
    expected = model.analyze(files, lines)
    a = EventLogAnalysis(log_files, log_lines)
    audit = {(r.event_log, r.line_number): r.verdict for r in a.audit.collect()}
    assert audit == expected["audit"]
    quarantine = {r.event_log: (r.reason, r.line_number) for r in a.quarantine.collect()}
    assert quarantine == expected["quarantine"]
    latest = {
        (r.event_log, r.stage_id, r.stage_attempt_id, r.task_index): {
            k: r[k] for k in ("task_id", "attempt", *events.METRICS)
        }
        for r in a.latest_tasks.collect()
    }
    assert latest == expected["latest"]
    universe = {
        (r.event_log, r.stage_id, r.stage_attempt_id): (r.name, r.status, r.task_count)
        for r in a.universe.collect()
    }
    assert universe == expected["states"]
    chosen = {
        (r.event_log, r.stage_id): (r.stage_attempt_id, r.name, r.status, r.task_count)
        for r in a.chosen.collect()
    }
    assert chosen == expected["chosen"]
    profiles = {(r.event_log, r.stage_id): r.asDict() for r in a.profile.collect()}
    assert set(profiles) == {k for k, v in expected["tasks"].items() if v}
    for key, tasks in expected["tasks"].items():
        if not tasks:
            continue
        want, got = model.profile(tasks), profiles[key]
        for name, value in want.items():
            if value is None or (isinstance(value, float) and math.isinf(value)):
                assert got[name] == value, (key, name)
            else:
                assert got[name] == pytest.approx(value, rel=1e-12, abs=1e-12), (key, name)
    codes = {(r.event_log, r.stage_id): list(r.codes) for r in a.codes.collect()}
    for key, tasks in expected["tasks"].items():
        if tasks:
            assert codes[key] == model.codes(model.profile(tasks)), key
    return a


def test_odd_logs_match_model(spark, odd):
    a = compare_with_model(spark, *odd)
    chosen = {(r.event_log, r.stage_id): r for r in a.chosen.collect()}
    # The resubmission in segment 10 reopens stage 0 and renames it.
    s0 = chosen[("/logs/a/eventlog_v2_app-1", 0)]
    assert (s0.status, s0.name, s0.task_count) == ("incomplete", "again", 30)
    # Failed attempt 0 loses to completed attempt 1, even with fewer tasks.
    assert chosen[("/logs/d/app-8", 0)].stage_attempt_id == 1
    # A completed attempt without tasks never counts; an empty incomplete retry beats a failed one.
    assert ("/logs/d/app-8", 1) not in chosen
    assert chosen[("/logs/d/app-8", 2)].stage_attempt_id == 1
    assert chosen[("/logs/d/app-8", 3)].status == "failed"


def test_odd_logs_audit_verdicts(spark, odd):
    a = EventLogAnalysis(odd[0], odd[1])
    verdicts = {(r.event_log, r.line_number): r.verdict for r in a.audit.collect()}
    assert verdicts[("/logs/b/app-5.inprogress", 14)] == "truncated"
    assert verdicts[("/logs/c/app-6", 2)] == "corrupt"
    # The cut line ending segment 1 is corrupt because segment 2 follows; numbering runs on.
    assert verdicts[("/logs/c/eventlog_v2_app-7", 2)] == "corrupt"
    quarantine = {r.event_log: r.reason for r in a.quarantine.collect()}
    assert quarantine["/logs/a/app-3.lz4"] == "unsupported_codec"
    assert quarantine["/logs/a/eventlog_v2_app-4"] == "unsupported_codec"
    assert quarantine["/logs/a/eventlog_v2_app-2"] == "no_segments"
    assert quarantine["/logs/c/app-6"] == "corrupt"
    assert "/logs/d/app-8" not in quarantine


def test_segment_order_is_numeric(spark, odd):
    order = {
        r.path: r.segment_order
        for r in logs.order_log_segments(odd[0]).collect()
        if r.path is not None
    }
    assert order["/logs/a/eventlog_v2_app-1/events_2_app-1"] == 1
    assert order["/logs/a/eventlog_v2_app-1/events_10_app-1"] == 2
    empty = [r for r in logs.order_log_segments(odd[0]).collect() if r.path is None]
    assert [r.event_log for r in empty] == ["/logs/a/eventlog_v2_app-2"]
    lines = logs.read_event_logs(odd[0], odd[1]).filter(
        F.col("event_log") == "/logs/a/eventlog_v2_app-1"
    )
    numbers = sorted(r.line_number for r in lines.collect())
    assert numbers == list(range(1, 33 + 3 + 1))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables_match_model(spark, data_dir, folder):
    base = data_dir / folder
    log_files = spark.read.parquet(str(base / "log_files.parquet"))
    log_lines = spark.read.parquet(str(base / "log_lines.parquet"))
    files = [r.asDict() for r in log_files.collect()]
    lines = [r.asDict() for r in log_lines.collect()]
    compare_with_model(spark, log_files, log_lines, files, lines)


def test_outcome_counts_add_up(spark, odd):
    a = EventLogAnalysis(odd[0], odd[1])
    counts = attempts.task_outcome_counts(a.task_outcomes).collect()
    total = sum(r.success + r.failed + r.killed + r.other for r in counts)
    assert total == a.events.filter(F.col("kind") == events.TASK_END).count()
    app5 = [r for r in counts if r.event_log == "/logs/b/app-5.inprogress"][0]
    assert (app5.failed, app5.killed) == (2, 1)


def test_stage_summaries_nest_tasks_in_id_order(spark, odd):
    a = EventLogAnalysis(odd[0], odd[1])
    rows = a.stage_summaries.collect()
    assert [(r.event_log, r.stage_id) for r in rows] == sorted((r.event_log, r.stage_id) for r in rows)
    for r in rows:
        ids = [t.task_id for t in r.tasks]
        assert ids == sorted(ids)
    counts = {(r.event_log, r.stage_id): len(r.tasks) for r in rows}
    chosen = {(r.event_log, r.stage_id): r.task_count for r in a.chosen.collect()}
    assert counts == chosen


def test_log_catalog_flags(spark, odd):
    a = EventLogAnalysis(odd[0], odd[1])
    rows = {r.event_log: r for r in a.log_catalog().collect()}
    rolling = rows["/logs/a/eventlog_v2_app-1"]
    assert (rolling.layout, rolling.segments, rolling.codec, rolling.in_progress, rolling.accepted) == (
        "rolling", 2, "plain", False, True)
    assert rolling.lines == 33 + 3
    assert rows["/logs/b/app-5.inprogress"].in_progress and rows["/logs/b/app-5.inprogress"].accepted
    assert not rows["/logs/c/app-6"].accepted
    empty = rows["/logs/a/eventlog_v2_app-2"]
    assert (empty.segments, empty.codec, empty.accepted) == (0, None, False)
    assert rows["/logs/a/eventlog_v2_app-4"].codec == "snappy"
