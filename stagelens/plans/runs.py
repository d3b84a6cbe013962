"""Reports over the registry of experiment runs (``app_runs``) and their analysed logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.operators import context, rules, trends
from stagelens.operators import profile as prof
from stagelens.plans.analysis import EventLogAnalysis


def mode_name(mode: Column) -> Column:
    """A registered mode as written carelessly (case, surrounding spaces), normalised."""
    return F.lower(F.trim(mode))


def distinct_runs(app_runs: DataFrame) -> DataFrame:
    """One row per run id (registrations repeated verbatim count once), mode normalised."""
    return app_runs.dropDuplicates(["run_id"]).withColumn("mode", mode_name(F.col("mode")))


def run_wall_time_by_mode(app_runs: DataFrame) -> DataFrame:
    """Per mode: runs, runs with a wall time, and mean and maximum wall time of those."""
    wall = F.col("write_wall_time_seconds")
    return distinct_runs(app_runs).groupBy("mode").agg(
        F.count("*").alias("runs"),
        F.count(wall).alias("timed_runs"),
        F.avg(wall).alias("mean_wall_s"),
        F.max(wall).alias("max_wall_s"),
    )


def heaviest_stage_figures(analysis: EventLogAnalysis) -> DataFrame:
    """Per analysed log: its heaviest shuffle stage with the stage's full profile row."""
    heaviest = prof.heaviest_shuffle_stage(analysis.profile, analysis.chosen)
    return heaviest.select("event_log", "stage_id", "status").join(
        analysis.profile, ["event_log", "stage_id"]
    )


def _found_by_stage(stages: DataFrame) -> DataFrame:
    """Per profiled stage, its findings at default thresholds as one list in report order."""
    return rules.findings(stages, rules.Thresholds()).groupBy("event_log", "stage_id").agg(
        F.array_sort(
            F.collect_list(F.struct("position", "code", "evidence")),
            lambda a, b: F.signum(a["position"] - b["position"]).cast("int"),
        ).alias("found")
    )


def _summary_columns() -> list[Column]:
    """Columns of a summary that describe its heaviest stage, from ``status``, ``task_count`` and ``found``."""
    found = F.coalesce("found", F.array())
    return [
        F.col("status").alias("stage_status"),
        F.coalesce("task_count", F.lit(0)).cast("bigint").alias("task_count"),
        F.transform(found, lambda f: f["code"]).cast("array<string>").alias("diagnoses"),
        F.map_from_entries(F.transform(found, lambda f: F.struct(f["code"], f["evidence"])))
        .cast("map<string,map<string,double>>")
        .alias("evidence"),
    ]


def summarize_experiment_runs(app_runs: DataFrame, analysis: EventLogAnalysis) -> DataFrame:
    """One summary per run: heaviest shuffle stage, findings fired there, their evidence, wall time.

    Findings use default thresholds.  A run whose log is missing, rejected or
    without a shuffle stage gets a null stage, 0 tasks and no findings.
    """
    stages = heaviest_stage_figures(analysis)
    by_stage = _found_by_stage(stages.drop("status"))
    stages = stages.select("event_log", "stage_id", "status", "task_count").join(
        by_stage, ["event_log", "stage_id"], "left"
    )
    return distinct_runs(app_runs).join(stages, "event_log", "left").select(
        "run_id", "mode", "event_log", "stage_id", *_summary_columns(), "write_wall_time_seconds"
    )


def summarize_job_groups(analysis: EventLogAnalysis) -> DataFrame:
    """One summary per job group of each log, for runs that share one session.

    Gives the group's stages, its heaviest shuffle stage with the findings
    fired there, and the wall time from its first submission to its last
    completion among jobs that ended.  Stages outside any group count as one
    group, null.
    """
    stage_key, group_key = ["event_log", "stage_id"], ["event_log", "job_group"]
    started_jobs = context.jobs(analysis.context)
    groups = context.stage_job_groups(analysis.context, started_jobs)
    read = F.col("shuffle_read_bytes")
    heaviest = F.max_by(
        F.struct("stage_id", "status", "task_count"),
        F.when((F.col("task_count") >= rules.MIN_TASKS) & (read > 0), F.struct(read, -F.col("stage_id"))),
    )
    summaries = (
        analysis.chosen.join(groups, stage_key, "left")
        .join(analysis.profile.select(*stage_key, "shuffle_read_bytes"), stage_key, "left")
        .groupBy(*group_key)
        .agg(F.count("*").alias("stages"), heaviest.alias("heaviest"))
        .select(*group_key, "stages", "heaviest.*")
        .join(_found_by_stage(analysis.profile), stage_key, "left")
    )
    walls = started_jobs.filter("ended").groupBy(F.col("event_log").alias("log"), F.col("job_group").alias("group")).agg(
        (F.max("completed_ms") - F.min("submitted_ms")).alias("wall_ms")
    )
    same_group = (F.col("event_log") == F.col("log")) & F.col("job_group").eqNullSafe(F.col("group"))
    return summaries.join(walls, same_group, "left").select(
        *group_key, "stages", "stage_id", *_summary_columns(), "wall_ms"
    )


# Settings that only name a run, so they differ between any two.
NAMING_SETTINGS = (
    "spark.app.id",
    "spark.app.name",
    "spark.app.startTime",
    "spark.driver.host",
    "spark.driver.port",
    "spark.eventLog.dir",
)


def check_experiment_controls(
    app_runs: DataFrame, analysis: EventLogAnalysis, ignored: tuple[str, ...] = NAMING_SETTINGS
) -> DataFrame:
    """Settings and versions in which each mitigated run differs from its baseline, in order of their names.

    An experiment is sound if only the settings of its mechanism are listed.
    ``differences`` is null when either log is missing, rejected or does not
    tell its settings.
    """
    settings = context.log_settings(analysis.context).select("event_log", F.struct("*").alias("settings"))
    runs = distinct_runs(app_runs).join(settings, "event_log", "left")
    mine = runs.filter(F.col("baseline_run_id").isNotNull()).select(
        "run_id", "baseline_run_id", "mode", F.col("settings").alias("mine")
    )
    base = runs.select(F.col("run_id").alias("baseline_run_id"), F.col("settings").alias("base"))
    versions = {"Java Version": "java_version", "Spark Version": "spark_version"}

    def value(side: Column, name: Column) -> Column:
        found = F.try_element_at(side["properties"], name)
        for setting, field in versions.items():
            found = F.when(name == setting, side[field]).otherwise(found)
        return found

    mine_, base_ = F.col("mine"), F.col("base")
    names = F.array_union(F.map_keys(mine_["properties"]), F.map_keys(base_["properties"]))
    names = F.array_union(names, F.array(*[F.lit(name) for name in versions]))
    names = F.sort_array(F.array_except(names, F.array(*[F.lit(name) for name in ignored]).cast("array<string>")))
    compared = F.transform(
        names,
        lambda name: F.struct(
            name.alias("setting"), value(base_, name).alias("baseline_value"), value(mine_, name).alias("run_value")
        ),
    )
    differences = F.filter(compared, lambda c: ~c["baseline_value"].eqNullSafe(c["run_value"]))
    return mine.join(base, "baseline_run_id").select(
        "run_id",
        "baseline_run_id",
        "mode",
        F.when(mine_.isNotNull() & base_.isNotNull(), differences).alias("differences"),
    )


# Figures compared between a mitigated run and its baseline: name -> profile column.
COMPARED_FIGURES = (
    ("wall_time_s", "write_wall_time_seconds"),
    ("max_task_ms", "max_ms"),
    ("median_task_ms", "median_ms"),
    ("max_to_median", "max_to_median"),
    ("shuffle_read_bytes", "shuffle_read_bytes"),
    ("spill_bytes", "spill_bytes"),
    ("gc_share", "stage_gc_share"),
)


def compare_runs_before_after(app_runs: DataFrame, analysis: EventLogAnalysis) -> DataFrame:
    """Each mitigated run's figures beside its baseline's, one row per run and figure, unrounded."""
    stages = heaviest_stage_figures(analysis)
    runs = distinct_runs(app_runs)
    figures = runs.join(stages, "event_log", "left").select(
        "run_id",
        "baseline_run_id",
        "mode",
        *[F.col(col).cast("double").alias(name) for name, col in COMPARED_FIGURES],
    )
    names = [name for name, _ in COMPARED_FIGURES]
    mine = figures.select("run_id", "baseline_run_id", "mode", *names)
    base = figures.select(
        F.col("run_id").alias("baseline_run_id"), *[F.col(n).alias(f"b_{n}") for n in names]
    )
    paired = mine.filter(F.col("baseline_run_id").isNotNull()).join(base, "baseline_run_id")
    stacked = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(n).alias("metric"),
                    F.col(n).alias("run_value"),
                    F.col(f"b_{n}").alias("baseline_value"),
                )
                for n in names
            ]
        )
    )
    out = paired.select("run_id", "baseline_run_id", "mode", stacked)
    ratio = F.when(
        F.col("run_value").isNotNull() & (F.col("baseline_value") != 0),
        F.col("run_value") / F.col("baseline_value"),
    )
    return out.select(
        "run_id", "baseline_run_id", "mode", "metric", "run_value", "baseline_value", ratio.alias("ratio")
    )


EXPERIMENT_GROUP = r"^join-(baseline|aqe|salted)-([0-9]+)$"


def mitigation_effect_test(analysis: EventLogAnalysis) -> DataFrame:
    """Per mitigation and figure, how the job groups ``join-MODE-N`` changed against the baseline, and how likely by chance.

    A mitigated run is paired with the baseline run of the same log and
    number.  Figures are those of ``compare_runs_before_after``.
    """
    names = [name for name, _ in COMPARED_FIGURES]
    groups = summarize_job_groups(analysis).select("event_log", "stage_id", "job_group", (F.col("wall_ms") / 1000).alias("write_wall_time_seconds"))
    runs = (
        groups.join(analysis.profile, ["event_log", "stage_id"], "left")
        .select(
            "event_log",
            F.regexp_extract("job_group", EXPERIMENT_GROUP, 1).alias("mode"),
            F.regexp_extract("job_group", EXPERIMENT_GROUP, 2).alias("number"),
            F.array(*(F.col(column).cast("double") for _, column in COMPARED_FIGURES)).alias("figures"),
        )
        .filter("mode != ''")
    )
    base = runs.filter("mode = 'baseline'").select("event_log", "number", F.col("figures").alias("base"))
    metrics = F.array(*map(F.lit, names))
    paired = runs.filter("mode != 'baseline'").join(base, ["event_log", "number"]).select(
        "mode", F.explode(F.arrays_zip(metrics.alias("metric"), "figures", "base")).alias("pair")
    )
    value, against = F.col("pair.figures"), F.col("pair.base")
    finite = [F.abs(v) < float("inf") for v in (value, against)]
    differences = paired.select("mode", "pair.metric", F.when(finite[0] & finite[1], value - against).alias("difference"))
    # Every mode and metric has a row, also without any pair.
    every = analysis.log_lines.sparkSession.createDataFrame([(m, n) for m in ("aqe", "salted") for n in names], "mode string, metric string")
    return trends.effect_test(every.join(differences, ["mode", "metric"], "left"), ["mode", "metric"])
