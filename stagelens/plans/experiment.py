"""The hot-key join experiment: plain, adaptive and salted joins, written and checked equal.

Each mode runs under its own job group (``stagelens-hot-key-join-<mode>``),
so when the session writes an event log, the analyzer can tell the modes
apart in it.  Settings are scoped to each mode and restored afterwards.
"""

from __future__ import annotations

import logging
import time
from datetime import datetime, timezone
from statistics import median

from pyspark.sql import DataFrame, Row, SparkSession

from stagelens.operators import joins
from stagelens.operators.verify import MismatchError, difference_counts
from stagelens.session import scoped_settings
from stagelens.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

RESULT_COLUMNS = ("id", "key", "value", "dim_value")
MODES = ("baseline", "aqe", "salted")

# Baseline and salted modes keep adaptive execution off, so the skew they show is their own.
PLAIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


class JobGroup:
    """Tag the jobs of a block with a job group and description, restoring the old ones after."""

    def __init__(self, spark: SparkSession, group: str, description: str):
        self.sc = spark.sparkContext
        self.group, self.description = group, description

    def __enter__(self):
        self.saved = (
            self.sc.getLocalProperty("spark.jobGroup.id"),
            self.sc.getLocalProperty("spark.job.description"),
        )
        self.sc.setLocalProperty("spark.jobGroup.id", self.group)
        self.sc.setLocalProperty("spark.job.description", self.description)
        return self

    def __exit__(self, *exc):
        self.sc.setLocalProperty("spark.jobGroup.id", self.saved[0])
        self.sc.setLocalProperty("spark.job.description", self.saved[1])


def run_mode(
    mode: str,
    fact: DataFrame,
    dim: DataFrame,
    hot: DataFrame,
    path: str,
    partitions: int = joins.DEFAULT_PARTITIONS,
    split: joins.SkewSplit = joins.SkewSplit(),
) -> dict:
    """Run one mode's join, write it to ``path`` and return its timing and stage task counts.

    The time covers all that a mode needs, such as reading the list of hot keys.
    """
    spark = fact.sparkSession
    started_at = datetime.now(timezone.utc)
    started = time.perf_counter()
    group = f"stagelens-hot-key-join-{mode}-{time.time_ns()}"
    if mode == "baseline":
        settings, joined = PLAIN_SETTINGS, joins.merge_join(fact, dim, "key", partitions)
    elif mode == "aqe":
        settings = joins.adaptive_skew_settings(partitions, split)
        joined = joins.adaptive_join(fact, dim, "key", split)
    elif mode == "salted":
        settings, joined = PLAIN_SETTINGS, joins.salted_join(fact, dim, hot, "key", "id", partitions)
    else:
        raise ValueError(f"unknown mode {mode!r}")
    with scoped_settings(spark, settings), JobGroup(spark, group, f"hot-key join, {mode}"):
        write_table(joined.select(*RESULT_COLUMNS), path)
    seconds = time.perf_counter() - started
    tasks = joins.stage_task_counts(spark, group)
    was_split = mode == "aqe" and any(n > partitions for n in tasks)
    if mode == "aqe" and not was_split:
        log.warning("adaptive join ran no stage with more than %d tasks: no partition was split", partitions)
    return {
        "mode": mode,
        "seconds": seconds,
        "stage_tasks": tasks,
        "split": was_split,
        "group": group,
        "started_at": started_at,
    }


def event_log_location(spark: SparkSession) -> str | None:
    """Where this application's event log is written, or None when event logging is off.

    The path follows Spark's naming: ``eventlog_v2_<app id>`` for rolling logs,
    else ``<app id>`` with the codec suffix when the log is compressed.
    """
    conf = spark.sparkContext.getConf()
    if conf.get("spark.eventLog.enabled", "false").lower() != "true":
        return None
    base = conf.get("spark.eventLog.dir", "file:/tmp/spark-events").rstrip("/")
    app = spark.sparkContext.applicationId
    if conf.get("spark.eventLog.rolling.enabled", "false").lower() == "true":
        return f"{base}/eventlog_v2_{app}"
    if conf.get("spark.eventLog.compress", "false").lower() == "true":
        return f"{base}/{app}.{conf.get('spark.eventLog.compression.codec', 'zstd')}"
    return f"{base}/{app}"


RUNS_SCHEMA = (
    "run_id bigint, experiment string, mode string, event_log string, started_at timestamp, "
    "write_wall_time_seconds double, baseline_run_id bigint, job_group string"
)


def run_registry(spark: SparkSession, experiment: str, runs: list[dict]) -> DataFrame:
    """The runs of one experiment shaped like ``app_runs`` (plus the job group of each mode).

    Mitigated runs point at the baseline run; all modes share the
    application's event log and are told apart in it by their job group.
    """
    log_path = event_log_location(spark)
    first = time.time_ns()
    ids = {r["mode"]: first + i for i, r in enumerate(runs)}
    rows = [
        Row(
            run_id=ids[r["mode"]],
            experiment=experiment,
            mode=r["mode"],
            event_log=log_path,
            started_at=r["started_at"],
            write_wall_time_seconds=float(r["seconds"]),
            baseline_run_id=None if r["mode"] == "baseline" else ids.get("baseline"),
            job_group=r["group"],
        )
        for r in runs
    ]
    return spark.createDataFrame(rows, RUNS_SCHEMA)


def hot_key_join_experiment(
    fact: DataFrame,
    dim: DataFrame,
    salt_keys: DataFrame,
    out_dir: str,
    partitions: int = joins.DEFAULT_PARTITIONS,
    split: joins.SkewSplit = joins.SkewSplit(),
) -> DataFrame:
    """Run all three modes, write each result under ``out_dir/<mode>``, and verify equal multisets.

    Also writes ``out_dir/runs``, a registry of the three runs shaped like
    ``app_runs``.  The modes' events are kept only if the session writes an
    event log.  Returns ``mode``, ``rows_written``, ``equal_to_baseline``;
    raises :class:`MismatchError` after reporting when a mitigated result differs.
    """
    spark = fact.sparkSession
    hot = joins.hot_key_buckets(salt_keys)
    if event_log_location(spark) is None:
        log.warning("spark.eventLog.enabled is off: the experiment leaves no event log to analyze")
    runs = [run_mode(mode, fact, dim, hot, f"{out_dir}/{mode}", partitions, split) for mode in MODES]
    write_table(run_registry(spark, "hot-key-join", runs), f"{out_dir}/runs")
    baseline = read_table(spark, f"{out_dir}/baseline", RESULT_COLUMNS)
    mitigated = {mode: read_table(spark, f"{out_dir}/{mode}", RESULT_COLUMNS) for mode in MODES[1:]}
    compared = {mode: difference_counts(baseline, written, RESULT_COLUMNS).first() for mode, written in mitigated.items()}
    rows = [Row(mode=MODES[0], rows_written=compared[MODES[1]].left_rows, equal_to_baseline=True)]
    for mode, diff in compared.items():
        equal = diff.left_only == 0 and diff.right_only == 0
        rows.append(Row(mode=mode, rows_written=diff.right_rows, equal_to_baseline=equal))
    report = spark.createDataFrame(rows, "mode string, rows_written bigint, equal_to_baseline boolean")
    for row in rows:
        log.info("%s: %d rows, equal to baseline: %s", row.mode, row.rows_written, row.equal_to_baseline)
    bad = [r.mode for r in rows if not r.equal_to_baseline]
    if bad:
        raise MismatchError(f"join result differs from the baseline in mode(s): {', '.join(bad)}")
    return report


def join_mitigation_timing(
    fact: DataFrame,
    dim: DataFrame,
    salt_keys: DataFrame,
    out_dir: str,
    partitions: int = joins.DEFAULT_PARTITIONS,
    split: joins.SkewSplit = joins.SkewSplit(),
    repeats: int = 3,
) -> DataFrame:
    """Median wall time of each mode's join-and-write, its speed-up over the plain join, and its widest stage.

    One run of every mode first warms the session up and does not count.  Of
    the ``repeats`` rounds after it, each starts with another mode.
    Returns ``mode``, ``wall_seconds``, ``speedup_vs_baseline`` and
    ``max_stage_tasks`` (more tasks than partitions means a split happened).
    """
    spark = fact.sparkSession
    hot = joins.hot_key_buckets(salt_keys)
    runs: dict[str, list[dict]] = {mode: [] for mode in MODES}
    for turn in range(repeats + 1):
        first = turn % len(MODES)
        for mode in MODES[first:] + MODES[:first]:
            run = run_mode(mode, fact, dim, hot, f"{out_dir}/{mode}", partitions, split)
            if turn:
                runs[mode].append(run)
    seconds = {mode: median(run["seconds"] for run in own) for mode, own in runs.items()}
    rows = [
        Row(
            mode=mode,
            wall_seconds=seconds[mode],
            speedup_vs_baseline=seconds["baseline"] / seconds[mode],
            max_stage_tasks=max((tasks for run in own for tasks in run["stage_tasks"]), default=0),
        )
        for mode, own in runs.items()
    ]
    return spark.createDataFrame(
        rows, "mode string, wall_seconds double, speedup_vs_baseline double, max_stage_tasks bigint"
    )


def adaptive_join_written(
    fact: DataFrame,
    dim: DataFrame,
    path: str,
    partitions: int = joins.DEFAULT_PARTITIONS,
    split: joins.SkewSplit = joins.SkewSplit(),
) -> tuple[DataFrame, bool]:
    """Run the adaptive join inside its scoped settings, write it, and say whether a partition was split."""
    empty_hot = fact.sparkSession.createDataFrame([], "key bigint, _buckets int")
    run = run_mode("aqe", fact, dim, empty_hot, path, partitions, split)
    return read_table(fact.sparkSession, path, RESULT_COLUMNS), run["split"]

