"""Reading real log files: plain, gzip and zstd files and rolling directories give the same analysis."""

import gzip
import json
import tempfile
from pathlib import Path

import pytest
import zstandard
from pyspark.sql import functions as F

from stagelens.operators.joins import plan_text
from stagelens.plans.analysis import EventLogAnalysis
from stagelens.plans.analyzer import analyze_logs_by_path
from stagelens.sources import logs
from stagelens.sources.tables import read_table, write_table
from tests.test_logs import stage_event, task_end


def lines_of_app():
    # A made-up application log: one stage of 25 tasks, task 3 slow and heavy.
    return [stage_event("Submitted", 0, name="load")] + [
        task_end(0, i, launch=0, finish=100 + (5000 if i == 3 else i), remote=10 + (900 if i == 3 else 0))
        for i in range(25)
    ] + [stage_event("Completed", 0)]


def test_folder_reader_matches_tables(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    text = "\n".join(lines_of_app()) + "\n"
    (root / "plain-app").write_text(text)
    with gzip.open(root / "gz-app.gz", "wt") as f:
        f.write(text)
    (root / "zstd-app.ZSTD").write_bytes(zstandard.ZstdCompressor().compress(text.encode()))
    rolling = root / "eventlog_v2_roll"
    rolling.mkdir()
    half = len(lines_of_app()) // 2
    (rolling / "events_10_roll").write_text("\n".join(lines_of_app()[half:]) + "\n")
    (rolling / "events_2_roll").write_text("\n".join(lines_of_app()[:half]) + "\n")
    (rolling / "appstatus_roll").write_text("")
    (root / "old-app.lz4").write_bytes(b"\x04\x22\x4d\x18junk")

    log_files, log_lines = logs.read_log_folder(spark, str(root))
    a = EventLogAnalysis(log_files, log_lines)
    verdicts = {r.event_log.rsplit("/", 1)[-1]: (r.task_count, list(r.codes)) for r in a.stage_verdicts().collect()}
    assert verdicts == {name: (25, ["DATA_SKEW"]) for name in ("plain-app", "gz-app.gz", "zstd-app.ZSTD", "eventlog_v2_roll")}
    reasons = {r.event_log.rsplit("/", 1)[-1]: r.reason for r in a.quarantine.collect()}
    assert reasons == {"old-app.lz4": "unsupported_codec"}
    numbers = sorted(
        r.line_number for r in a.lines.filter(F.col("event_log").endswith("eventlog_v2_roll")).collect()
    )
    assert numbers == list(range(1, len(lines_of_app()) + 1))


def test_table_roundtrip_overwrites(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/t"
    df = spark.createDataFrame([(1, "a", 2.0), (1, "a", 2.0)], "id bigint, k string, v double")
    write_table(df, path)
    write_table(df, path)
    back = read_table(spark, path, ["id", "k"])
    assert back.columns == ["id", "k"] and back.count() == 2
    assert "ReadSchema: struct<id:bigint,k:string>" in plan_text(back)


def test_line_numbers_survive_files_split_across_tasks(spark):
    from stagelens.session import scoped_settings

    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    # A made-up plain log long enough to be read in many splits.
    lines = [json.dumps({"Event": "Filler", "n": i, "pad": "x" * (i % 50)}) for i in range(5000)]
    (root / "big-app").write_text("\n".join(lines) + "\n")
    with scoped_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k", "spark.sql.files.openCostInBytes": "0"}):
        assert spark.read.text(str(root / "big-app")).rdd.getNumPartitions() > 4
        _, log_lines = logs.read_log_folder(spark, str(root))
        rows = log_lines.collect()
    assert len(rows) == len(lines)
    by_number = {r.line_number: r.line for r in rows}
    assert sorted(by_number) == list(range(1, len(lines) + 1))
    assert all(json.loads(by_number[i + 1])["n"] == i for i in range(len(lines)))


def test_logs_that_cannot_be_read_are_refused(spark):
    root = Path(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    (root / "old").mkdir()
    (root / "old" / "app.LZ4").write_bytes(b"\x04\x22\x4d\x18junk")
    (root / "eventlog_v2_none").mkdir()
    (root / "eventlog_v2_none" / "appstatus_none").write_text("ended")
    (root / "eventlog_v2_empty").mkdir()
    (root / "eventlog_v2_empty" / "appstatus_empty").write_text("")
    for name, fault in {"old": "app.LZ4", "eventlog_v2_none": "no segments", "eventlog_v2_empty": "no event log"}.items():
        with pytest.raises(ValueError, match=fault):
            analyze_logs_by_path(spark, str(root / name))
