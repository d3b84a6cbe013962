"""Reports over the analysed logs and the run registry."""

import math

import pytest
from pyspark.sql import functions as F

from stagelens.plans import join_jobs, log_jobs
from stagelens.plans.analysis import EventLogAnalysis, read_log_tables
from stagelens.plans.analyzer import analyze_one_stage, export_fleet_tasks
from tests.test_logs import FILES_SCHEMA, LINES_SCHEMA, odd_logs


@pytest.fixture(scope="module")
def analysis(spark, data_dir):
    return log_jobs.open_logs(spark, str(data_dir / "sf0.01"))


def test_sweep_is_monotone_and_matches_defaults(analysis):
    rows = analysis.threshold_sweep().collect()
    assert len(rows) == 5 * 4 * 3 * 3
    by = {(r.max_to_median, r.vs_uniform, r.spill_share, r.gc_share): r for r in rows}
    for (m, v, s, g), r in by.items():
        for (m2, v2, s2, g2), r2 in by.items():
            if m2 >= m and v2 >= v and s2 >= s and g2 >= g:
                assert r2.data_skew <= r.data_skew
                assert r2.spill_pressure <= r.spill_pressure
                assert r2.gc_pressure <= r.gc_pressure
    ranked = analysis.ranked.groupBy("code").count().collect()
    counts = {r.code: r["count"] for r in ranked}
    default = by[(3.0, 2.5, 0.1, 0.2)]
    assert default.data_skew == counts.get("DATA_SKEW", 0)
    assert default.spill_pressure == counts.get("SPILL_PRESSURE", 0)
    assert default.gc_pressure == counts.get("GC_PRESSURE", 0)


def test_leaderboard_order(analysis):
    rows = analysis.fleet_skew_leaderboard(5).collect()
    assert [r.position for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-r.imbalance, r.event_log, r.stage_id) for r in rows]
    assert keys == sorted(keys)
    skewed = analysis.ranked.filter(F.col("code") == "DATA_SKEW").count()
    assert len(rows) == min(5, skewed)


def test_stage_report_covers_every_stage(analysis):
    report = analysis.stage_report().collect()
    stages = analysis.chosen.count()
    findings = analysis.ranked.count()
    with_findings = analysis.ranked.select("event_log", "stage_id").distinct().count()
    assert len(report) == findings + (stages - with_findings)
    assert all((r.code is None) == (r.explanation is None) for r in report)
    keys = [(r.event_log, r.stage_id) for r in report]
    assert keys == sorted(keys)


def test_summary_counts(analysis):
    summary = {r.event_log: r for r in analysis.log_findings_summary().collect()}
    verdicts = analysis.stage_verdicts().collect()
    for log, row in summary.items():
        mine = [v for v in verdicts if v.event_log == log]
        assert row.stages == len(mine)
        assert row.any_finding == sum(1 for v in mine if v.codes)
        assert row.diagnosable == sum(1 for v in mine if v.task_count >= 2)


def test_empty_selection_fails(spark, data_dir):
    with pytest.raises(ValueError):
        log_jobs.select_stage(spark, str(data_dir / "sf0.01"), stage_id=987654)
    files, lines = read_log_tables(spark, str(data_dir / "sf0.01"))
    with pytest.raises(ValueError, match="No stage data was found"):
        analyze_one_stage(files, lines, 987654)
    picked = analyze_one_stage(files, lines, 0).collect()
    whole = EventLogAnalysis(files, lines).stage_verdicts().filter("stage_id = 0").collect()
    assert sorted(map(tuple, picked)) == sorted(map(tuple, whole))


def test_one_stage_is_found_by_parsing_each_line_once(spark):
    files, lines = odd_logs()
    read = spark.sparkContext.accumulator(0)

    def counted(line):
        read.add(1)
        return line

    log_lines = spark.createDataFrame(lines, LINES_SCHEMA)
    watched = log_lines.withColumn("line", F.udf(counted, "string").asNondeterministic()("line"))
    assert analyze_one_stage(spark.createDataFrame(files, FILES_SCHEMA), watched, 0).count() > 0
    assert 0 < read.value <= len(lines)


def test_run_summaries_and_comparison(spark, data_dir):
    base = str(data_dir / "odd")
    runs = spark.read.parquet(f"{base}/app_runs.parquet")
    summaries = join_jobs.summarize_experiment_runs(spark, base).collect()
    assert len(summaries) == runs.select("run_id").distinct().count()
    for r in summaries:
        assert r.mode == r.mode.strip().lower()
        if r.stage_id is None:
            assert r.task_count == 0 and r.diagnoses == [] and r.evidence == {}
        assert set(r.evidence) == set(r.diagnoses)
    compared = join_jobs.compare_runs_before_after(spark, base).collect()
    for r in compared:
        if r.run_value is None or r.baseline_value in (None, 0):
            assert r.ratio is None
        else:
            assert r.ratio == pytest.approx(r.run_value / r.baseline_value)


def test_approximate_quantiles_keep_their_rank_bound(analysis):
    from stagelens.operators.profile import approx_task_duration_quantiles

    durations = {}
    for r in analysis.chosen_tasks.select("event_log", "stage_id", "duration_ms").collect():
        durations.setdefault((r.event_log, r.stage_id), []).append(r.duration_ms)
    for r in approx_task_duration_quantiles(analysis.chosen_tasks).collect():
        xs = sorted(durations[(r.event_log, r.stage_id)])
        n = len(xs)
        assert r.task_count == n
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            lo = xs[max(1, int(math.floor((q - 0.01) * n))) - 1]
            hi = xs[min(n, int(math.ceil((q + 0.01) * n))) - 1]
            assert got in xs and lo <= got <= hi, (q, got, lo, hi)


def test_fleet_exports_of_two_inputs_do_not_disturb_each_other(spark, data_dir):
    first = log_jobs.fleet_log_tasks_export(spark, str(data_dir / "sf0.001"))
    before = first.count()
    again = log_jobs.fleet_log_tasks_export(spark, str(data_dir / "sf0.01"))
    want = log_jobs.open_logs(spark, str(data_dir / "sf0.01")).chosen_tasks
    assert again.count() == want.count()
    keys = ("event_log", "stage_id", "stage_attempt_id", "task_index", "task_id", "duration_ms")
    assert {tuple(r) for r in again.select(*keys).collect()} == {tuple(r) for r in want.select(*keys).collect()}
    assert first.count() == before > 0


def test_fleet_export_replaces_only_covered_logs(spark, analysis, tmp_path):
    tasks, path = analysis.chosen_tasks, str(tmp_path / "tasks")
    logs = tasks.select("event_log").distinct()
    one = logs.filter(F.col("event_log") == logs.agg(F.min("event_log")).first()[0])
    export_fleet_tasks(tasks, logs, path)
    assert export_fleet_tasks(tasks.limit(0), one, path).count() == 0
    stored = spark.read.parquet(path).filter("stage_id is not null")
    assert stored.count() == tasks.join(one, "event_log", "left_anti").count() > 0


def test_json_report_keeps_null_fields(spark, tmp_path):
    import json

    from stagelens.sources.reports import write_json_lines

    df = spark.createDataFrame(
        [(1, None, {"a": None, "b": 1.5})], "run_id bigint, stage_id bigint, evidence map<string,double>"
    )
    write_json_lines(df, str(tmp_path / "r"))
    line = spark.read.text(str(tmp_path / "r")).first().value
    assert json.loads(line) == {"run_id": 1, "stage_id": None, "evidence": {"a": None, "b": 1.5}}
