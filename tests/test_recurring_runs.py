"""Runs compared by query plan, run times on other numbers of cores, and causes of failures, on logs made up for the tests."""

import json
import random

from stagelens.operators import causes, chains, context, events, executions
from stagelens.plans import log_jobs
from stagelens.plans.analysis import EventLogAnalysis
from tests.test_log_context import submitted, task


def plan(name, number, *children):
    text = f"{name} [a#{number}L, plan_id={number}] over t1"
    return {"nodeName": name, "simpleString": text, "children": list(children), "metrics": [{"accumulatorId": number}]}


def run(app, at, queries):
    """A log of ``queries``: (execution id, plan, stages), where stages map ids to their time or None if skipped."""
    log = [{"Event": "SparkListenerApplicationStart", "App Name": app, "Timestamp": at}]
    for number, tree, stages in queries:
        log += [
            {"Event": events.QUERY_START, "executionId": number, "sparkPlanInfo": tree},
            {"Event": "SparkListenerJobStart", "Job ID": number, "Stage IDs": list(stages), "Properties": {"spark.sql.execution.id": str(number)}},
        ]
        for stage, took in stages.items():
            log += [] if took is None else [submitted(stage), task(stage, 0, finish=1 + took)]
    return log


def recurring(spark, logs):
    lines = [(path, number, json.dumps(line)) for path, log in logs.items() for number, line in enumerate(log, 1)]
    table = spark.createDataFrame(lines, "event_log string, line_number long, line string")
    kinds = (*events.USED_KINDS, *events.CONTEXT_KINDS, events.QUERY_START)
    return EventLogAnalysis(None, table, parsed=events.parse_lines(table, kinds=kinds))


def test_plans_are_equal_but_for_run_numbers():
    one, other = plan("Sort", 1, plan("Scan", 2)), plan("Sort", 77, plan("Scan", 5))
    assert executions.plan_hash(json.dumps(one)) == executions.plan_hash(json.dumps(other))
    changed = [plan("Sort", 1), plan("Sort", 1, plan("Scan", 2), plan("Scan", 2)), plan("Sort", 1, plan("Read", 2)), plan("Scan", 1, plan("Sort", 2))]
    chain, star = plan("A", 1, plan("B", 1, plan("C", 1))), plan("A", 1, plan("B", 1), plan("C", 1))
    assert len({executions.plan_hash(json.dumps(tree)) for tree in [one, *changed, chain, star]}) == 7
    assert executions.plan_hash(None) is None


def test_stages_are_found_again_under_other_ids(spark):
    sort, scan = (lambda n: plan("Sort", n, plan("Scan", n))), (lambda n: plan("Scan", n))
    logs = {
        "b": run("app", 100, [(0, sort(1), {0: 10, 1: 20}), (1, scan(2), {2: 5}), (2, scan(3), {3: 6})]),
        "a": run("app", 200, [(0, scan(9), {0: 50}), (1, sort(8), {1: None, 2: 40}), (2, scan(7), {5: 60}), (3, scan(7), {6: 1})]),
        "c": run("app", 300, [(4, sort(1), {7: 30, 8: 0})]),
        "d": run("App", 150, [(0, sort(1), {0: 1, 1: 1})]),
    }
    a = recurring(spark, logs)
    times = a.slow_stage_triage().select("event_log", "stage_id", "wall_ms")
    places = executions.stage_places(a.query_starts, context.jobs(a.context))
    rows = executions.compare_runs(context.app_starts(a.context), places, times).collect()
    assert {(r.event_log, r.stage_id): tuple(r[3:]) for r in rows} == {
        **{("b", n): (t, None, None, None, None) for n, t in enumerate((10, 20, 5, 6))},
        ("a", 0): (50, "b", 2, 5, 10.0), ("a", 2): (40, "b", 1, 20, 2.0), ("a", 5): (60, "b", 3, 6, 10.0), ("a", 6): (1, "b", None, None, None),
        ("c", 7): (30, "a", 1, None, None), ("c", 8): (0, "a", 2, 40, 0.0),
        ("d", 0): (1, None, None, None, None), ("d", 1): (1, None, None, None, None),
    }


def slow_time(durations, cores):
    """The time that passes when cores take the next task at each moment."""
    waiting, running, now = list(durations), [], 0
    while waiting or running:
        running = [end for end in running if end > now]
        while waiting and len(running) < cores:
            took = waiting.pop(0)
            running += [now + took] if took else []
        now = min(running, default=now)
    return now


def test_stage_times_equal_a_moment_by_moment_run():
    draw = random.Random(3)
    for _ in range(200):
        durations = [draw.randint(0, 9) for _ in range(draw.randint(0, 12))]
        times = [chains.time_on_cores(durations, cores) for cores in range(1, 14)]
        assert times == [slow_time(durations, cores) for cores in range(1, 14)]
        assert times == sorted(times, reverse=True)


def failed(stage, index, finish, **end):
    return task(stage, index, finish=finish, Failed=True) | {"Task End Reason": end}


def test_failures_of_given_logs_add_up(spark, data_dir):
    base = str(data_dir / "sf0.01")
    causes_found = log_jobs.failure_root_causes(spark, base).agg({"failures": "sum"}).first()[0]
    assert causes_found == log_jobs.executor_time_by_host(spark, base).agg({"failed_tasks": "sum"}).first()[0]
