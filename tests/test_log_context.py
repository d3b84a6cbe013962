"""Reports that need an application's settings, jobs and start, on event logs made up for the tests."""

import json

import pytest

from stagelens.operators import events
from stagelens.plans import join_jobs, log_jobs, runs
from stagelens.plans.analyzer import analyze_log_strict

GROUP = "spark.jobGroup.id"


def task(stage, index, finish=10, read=5, task_id=None, host="node-a", **info):
    flags = {"Failed": False, "Killed": False, "Speculative": False}
    return {
        "Event": "SparkListenerTaskEnd",
        "Stage ID": stage,
        "Task End Reason": {"Reason": "Success"},
        "Task Info": {
            "Task ID": index if task_id is None else task_id, "Index": index, "Launch Time": 1, "Finish Time": finish,
            "Host": host, **flags, **info,
        },
        "Task Metrics": {"Shuffle Read Metrics": {"Local Bytes Read": read, "Total Records Read": 1}},
    }


def submitted(stage, group=None):
    properties = {} if group is None else {GROUP: group}
    return {"Event": "SparkListenerStageSubmitted", "Stage Info": {"Stage ID": stage, "Stage Name": f"s{stage}"},
            "Properties": properties}


def job(number, stages, group=None, at=100):
    properties = None if group is None else {GROUP: group}
    return {"Event": "SparkListenerJobStart", "Job ID": number, "Stage IDs": stages, "Submission Time": at,
            "Properties": properties}


def job_end(number, at):
    return {"Event": "SparkListenerJobEnd", "Job ID": number, "Completion Time": at}


def test_job_group_summaries_of_given_sessions(spark, data_dir):
    base = str(data_dir / "sf0.01")
    rows = join_jobs.summarize_job_groups(spark, base).collect()
    keys = [(r.event_log, r.job_group) for r in rows]
    assert len(set(keys)) == len(keys)
    assert sum(r.stages for r in rows) == log_jobs.open_session_logs(spark, base).chosen.count()
    modes = {r.stage_id for r in rows if r.event_log == rows[0].event_log and (r.job_group or "").startswith("join-")}
    assert len(modes) > 1


def environment(java="21", **settings):
    return {"Event": "SparkListenerEnvironmentUpdate", "JVM Information": {"Java Version": java},
            "Spark Properties": {name.replace("_", "."): value for name, value in settings.items()}}
