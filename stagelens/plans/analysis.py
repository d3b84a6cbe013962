"""The event-log analyzer as one lazy plan over many applications.

``EventLogAnalysis`` wires the operators together: catalog -> ordered lines ->
parsed events -> audit -> surviving tasks -> stage attempts -> chosen attempts
-> stage profile -> findings.  Each property is a DataFrame built on demand;
nothing runs until an action.  The only shuffles are on keys that start with
``event_log``.

The parsed events feed several branches (the audit, tasks and stage events),
so :meth:`EventLogAnalysis.materialized` writes them once to a Parquet table
and continues from that table; JSON is then decoded exactly once per line.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stagelens.functions.columns import ratio_or_zero
from stagelens.operators import attempts, context, events, profile, rules
from stagelens.operators.rules import Thresholds
from stagelens.sources import logs
from stagelens.sources.tables import read_table, write_table


class EventLogAnalysis:
    """Lazy views of one set of event logs, from raw lines to findings."""

    def __init__(
        self,
        log_files: DataFrame | None,
        log_lines: DataFrame,
        thresholds: Thresholds = Thresholds(),
        parsed: DataFrame | None = None,
        stored: dict[str, DataFrame] | None = None,
    ):
        # Without a file listing, only views built from the parsed events are available.
        self.log_files = log_files
        self.log_lines = log_lines
        self.thresholds = thresholds
        self._parsed = parsed
        # Views by name that are read from stored tables instead of being built again.
        self.stored = stored or {}
        for name, table in self.stored.items():
            setattr(self, name, table)

    def with_thresholds(self, thresholds: Thresholds) -> EventLogAnalysis:
        return EventLogAnalysis(self.log_files, self.log_lines, thresholds, self.parsed, self.stored)

    def materialized(self, path: str) -> EventLogAnalysis:
        """Write the parsed events to ``path`` and continue from there.

        The table is partitioned by event kind, so task and stage projections
        read only their own partitions, and nested-column pruning reads only
        the event fields a projection uses.
        """
        self.parsed.write.mode("overwrite").partitionBy("kind").parquet(path)
        return EventLogAnalysis(
            self.log_files, self.log_lines, self.thresholds, read_parsed(self.log_lines.sparkSession, path, self.parsed.schema)
        )

    def stored_under(self, folder: str) -> EventLogAnalysis:
        """Write the parsed events, latest tasks and stage attempts once each to ``folder`` and continue from there.

        The stage attempts are written last, so the folder is complete once they are.
        """
        spark = self.log_lines.sparkSession
        fresh = self.materialized(f"{folder}/events")
        write_table(fresh.latest_tasks, f"{folder}/tasks")
        tasks = read_table(spark, f"{folder}/tasks")
        write_table(attempts.stage_attempt_universe(fresh.states, tasks), f"{folder}/stage-attempts")
        stored = {"latest_tasks": tasks, "universe": read_table(spark, f"{folder}/stage-attempts")}
        return EventLogAnalysis(self.log_files, self.log_lines, self.thresholds, fresh.parsed, stored)

    def only(self, event_log: str) -> EventLogAnalysis:
        """The analysis of one log; lines of other logs are not parsed."""
        files = self.log_files.join(self.catalog.filter(F.col("event_log") == event_log), "path", "left_semi")
        path = F.col("path")
        lines = self.log_lines.filter((path == event_log) | path.startswith(event_log + "/"))
        mine = F.col("event_log") == event_log
        parsed = None if self._parsed is None else self._parsed.filter(mine)
        stored = {name: table.filter(mine) for name, table in self.stored.items()}
        return EventLogAnalysis(files, lines, self.thresholds, parsed, stored)

    # -- layout -----------------------------------------------------------------------------
    @cached_property
    def catalog(self) -> DataFrame:
        return logs.file_catalog(self.log_files)

    @cached_property
    def layouts(self) -> DataFrame:
        return logs.log_layouts(self.catalog)

    @cached_property
    def lines(self) -> DataFrame:
        return logs.read_event_logs(self.log_files, self.log_lines)

    # -- parsing and audit ----------------------------------------------------------------
    @property
    def parsed(self) -> DataFrame:
        if self._parsed is None:
            self._parsed = events.parse_lines(self.lines, kinds=events.USED_KINDS + events.CONTEXT_KINDS)
        return self._parsed

    @cached_property
    def audit(self) -> DataFrame:
        return events.audit_log_integrity(self.parsed)

    @cached_property
    def corrupt_logs(self) -> DataFrame:
        return self.audit.filter(F.col("verdict") == "corrupt").select("event_log").distinct()

    @cached_property
    def quarantine(self) -> DataFrame:
        """Logs rejected or partly skipped, with the first applicable reason."""
        layout = self.layouts.filter(F.col("layout_problem").isNotNull()).select(
            "event_log",
            F.col("layout_problem").alias("reason"),
            F.lit(None).cast("bigint").alias("line_number"),
            F.lit(0).alias("order"),
        )
        # Audit rows exist only for readable logs, so they never collide with layout problems.
        audited = self.audit.groupBy("event_log").agg(
            F.min(F.when(F.col("verdict") == "corrupt", F.col("line_number"))).alias("first_corrupt"),
            F.max(F.when(F.col("verdict") == "truncated", F.col("line_number"))).alias("truncated"),
        )
        content = audited.select(
            "event_log",
            F.when(F.col("first_corrupt").isNotNull(), F.lit("corrupt"))
            .otherwise(F.lit("truncated"))
            .alias("reason"),
            F.coalesce("first_corrupt", "truncated").alias("line_number"),
            F.lit(1).alias("order"),
        )
        return layout.unionByName(content).drop("order")

    @cached_property
    def rejected_logs(self) -> DataFrame:
        """Logs the analysis must not use at all (unsupported codec, no segments, corrupt)."""
        return self.quarantine.filter(F.col("reason") != "truncated").select("event_log")

    @cached_property
    def events(self) -> DataFrame:
        return events.decode_events(self.parsed, self.corrupt_logs)

    @cached_property
    def context(self) -> DataFrame:
        """Events about the application itself: start, settings and jobs, and submitted stages."""
        kinds = (*events.CONTEXT_KINDS, events.STAGE_SUBMITTED)
        return events.decode_events(self.parsed, self.corrupt_logs, kinds)

    @cached_property
    def query_starts(self) -> DataFrame:
        """Starts of queries with their plans, if they were parsed."""
        return events.decode_events(self.parsed, self.corrupt_logs, (events.QUERY_START,))

    # -- tasks ----------------------------------------------------------------------------
    @cached_property
    def task_outcomes(self) -> DataFrame:
        return events.task_outcomes(self.events)

    @cached_property
    def successful_task_events(self) -> DataFrame:
        return events.successful_task_events(self.events)

    @cached_property
    def task_metrics(self) -> DataFrame:
        return events.task_metrics(self.events)

    @cached_property
    def latest_tasks(self) -> DataFrame:
        return attempts.latest_task_attempts(events.successful_tasks(self.events))

    @cached_property
    def task_ends(self) -> DataFrame:
        """Every task-end event with valid ids, failed and killed ones included."""
        return events.task_ends(self.events)

    # -- stage attempts -------------------------------------------------------------------
    @cached_property
    def stage_events(self) -> DataFrame:
        return events.stage_events(self.events)

    @cached_property
    def states(self) -> DataFrame:
        return attempts.stage_attempt_states(self.stage_events)

    @cached_property
    def universe(self) -> DataFrame:
        return attempts.stage_attempt_universe(self.states, self.latest_tasks)

    @cached_property
    def chosen(self) -> DataFrame:
        return attempts.choose_stage_attempts(self.universe)

    @cached_property
    def chosen_tasks(self) -> DataFrame:
        return attempts.chosen_attempt_tasks(self.latest_tasks, self.chosen)

    @cached_property
    def stage_summaries(self) -> DataFrame:
        """Chosen stages with their tasks nested in task-id order."""
        return attempts.stage_summaries(self.chosen, self.chosen_tasks)

    # -- profile and findings ---------------------------------------------------------------
    @cached_property
    def profile(self) -> DataFrame:
        return profile.stage_profile(self.chosen_tasks)

    @property
    def findings(self) -> DataFrame:
        return rules.findings(self.profile, self.thresholds)

    @property
    def ranked(self) -> DataFrame:
        return rules.ranked_diagnosis(self.profile, self.thresholds)

    @property
    def codes(self) -> DataFrame:
        return rules.stage_codes(self.profile, self.thresholds)

    # -- reports ------------------------------------------------------------------------------
    def stage_findings(self) -> DataFrame:
        """Every chosen stage with its findings, explanations and evidence, stages without findings included."""
        return self.chosen.join(self.findings, ["event_log", "stage_id"], "left").drop("stage_attempt_id")

    def stage_report(self) -> DataFrame:
        """Every chosen stage with its findings and explanations, in reading order."""
        return self.stage_findings().drop("evidence").orderBy("event_log", "stage_id", "position")

    def stage_verdicts(self) -> DataFrame:
        """One row per chosen stage with its attempt, name, status, task count and fired codes."""
        codes = self.codes
        return self.chosen.join(codes, ["event_log", "stage_id"], "left").select(
            "event_log",
            "stage_id",
            "stage_attempt_id",
            "name",
            "status",
            "task_count",
            F.coalesce("codes", F.array().cast("array<string>")).alias("codes"),
        )

    def log_catalog(self) -> DataFrame:
        """Every log with layout, codec, segment and line counts, and whether it is accepted."""
        # Counted by file first, so that only one row per file meets the catalog.
        line_counts = (
            self.log_lines.groupBy("path")
            .agg(F.count("*").alias("lines"))
            .join(self.catalog.filter("is_segment").select("path", "event_log"), "path")
            .groupBy("event_log")
            .agg(F.sum("lines").alias("lines"))
        )
        rejected = self.rejected_logs.withColumn("rejected", F.lit(True))
        return (
            self.layouts.join(line_counts, "event_log", "left")
            .join(rejected, "event_log", "left")
            .select(
                "event_log",
                "layout",
                "codec",
                "in_progress",
                F.col("segments").cast("bigint"),
                F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                F.col("rejected").isNull().alias("accepted"),
            )
        )

    def log_findings_summary(self) -> DataFrame:
        """Per log: chosen stages, diagnosable stages and stages firing each rule."""
        codes = F.col("codes")
        return (
            self.stage_verdicts()
            .groupBy("event_log")
            .agg(
                F.count("*").alias("stages"),
                F.count_if(F.col("task_count") >= rules.MIN_TASKS).alias("diagnosable"),
                F.count_if(F.array_contains(codes, rules.DATA_SKEW)).alias("data_skew"),
                F.count_if(F.array_contains(codes, rules.SPILL_PRESSURE)).alias("spill_pressure"),
                F.count_if(F.array_contains(codes, rules.GC_PRESSURE)).alias("gc_pressure"),
                F.count_if(F.size(codes) > 0).alias("any_finding"),
            )
        )

    def fleet_skew_leaderboard(self, k: int = 20) -> DataFrame:
        """The ``k`` most imbalanced stages that fire DATA_SKEW at default thresholds.

        ``orderBy().limit(k)`` plans as a top-k that keeps ``k`` rows per task,
        so the ranking never gathers the fleet's stages in one place.
        """
        signals = rules.skew_signals(Thresholds())
        top = (
            self.profile.filter(signals["fires"])
            .select(
                "event_log",
                "stage_id",
                F.greatest("byte_vs_uniform", "record_vs_uniform").alias("imbalance"),
                "max_to_median",
                "task_count",
            )
            .orderBy(F.desc("imbalance"), "event_log", "stage_id")
            .limit(k)
        )
        # The top-k is at most k rows, so numbering it in one window is bounded.
        order = Window.orderBy(F.desc("imbalance"), "event_log", "stage_id")
        return top.select(F.row_number().over(order).cast("int").alias("position"), "*")

    def slow_stage_triage(self) -> DataFrame:
        """Each log's stages by elapsed time, with the time spent waiting for the last task, and the fired codes."""
        key = ["event_log", "stage_id"]
        spans = attempts.latest_task_attempts(events.successful_tasks(self.events), ("launch_ms", "finish_ms"))
        spans = attempts.chosen_attempt_tasks(spans, self.chosen)
        # Keeping the two latest tasks of a stage is a group limit, which Spark applies before the shuffle too.
        latest = Window.partitionBy(*key).orderBy(F.desc("finish_ms"))
        waits = (
            spans.withColumn("place", F.row_number().over(latest))
            .filter("place <= 2")
            .groupBy(*key)
            .agg((F.max("finish_ms") - F.min("finish_ms")).alias("last_task_wait_ms"))
        )
        stages = spans.groupBy(*key).agg(F.min("launch_ms").alias("began"), F.max("finish_ms").alias("ended"))
        log = Window.partitionBy("event_log")
        wall = F.col("ended") - F.col("began")
        log_wall = F.max("ended").over(log) - F.min("began").over(log)
        slowest_first = log.orderBy(F.desc("wall_ms"), "stage_id")
        return (
            stages.select(*key, wall.alias("wall_ms"), ratio_or_zero(wall, log_wall).alias("wall_share"))
            .withColumn("position", F.row_number().over(slowest_first))
            .join(waits, key)
            .join(self.stage_verdicts(), key)
            .select(*key, "position", "name", "wall_ms", "last_task_wait_ms", "wall_share", "codes")
        )

    def stage_imbalance_trend(self) -> DataFrame:
        """Each application's stages from run to run, by application and stage name, with the figures of the run before.

        Stages of one name in one log share a row that holds their largest figures.
        """
        skewed = rules.skew_signals(self.thresholds)["fires"]
        figures = (
            self.profile.withColumn("skewed", skewed)
            .join(self.chosen.select("event_log", "stage_id", F.col("name").alias("stage_name")), ["event_log", "stage_id"])
            .groupBy("event_log", "stage_name")
            .agg(
                F.count("*").alias("stages"),
                F.max(F.greatest("byte_vs_uniform", "record_vs_uniform")).alias("imbalance"),
                F.max("max_to_median").alias("max_to_median"),
                F.bool_or("skewed").alias("data_skew"),
            )
        )
        runs = Window.partitionBy("app_name", "stage_name").orderBy("started_at", "event_log")
        return context.app_starts(self.context).join(figures, "event_log").select(
            "app_name",
            "stage_name",
            "event_log",
            "started_at",
            F.row_number().over(runs).cast("bigint").alias("run"),
            "stages",
            "imbalance",
            "max_to_median",
            "data_skew",
            F.lag("imbalance").over(runs).alias("previous_imbalance"),
            F.lag("max_to_median").over(runs).alias("previous_max_to_median"),
        )

    def threshold_sweep(
        self,
        max_to_median: list[float] = (2, 2.5, 3, 4, 5),
        vs_uniform: list[float] = (2, 2.5, 3, 5),
        spill_share: list[float] = (0.05, 0.1, 0.2),
        gc_share: list[float] = (0.1, 0.2, 0.3),
    ) -> DataFrame:
        """How many stages each rule flags for every combination of the threshold lists.

        All counts come from one global aggregate with a ``count_if`` per
        setting; the grid is then laid out from that single row, so the
        profile is read once whatever the grid size.
        """
        p = self.profile
        skew_cols, spill_cols, gc_cols = {}, {}, {}
        for i, m in enumerate(max_to_median):
            for j, v in enumerate(vs_uniform):
                t = Thresholds(max_to_median=m, shuffle_vs_uniform=v, records_vs_uniform=v)
                skew_cols[f"skew_{i}_{j}"] = F.count_if(rules.skew_signals(t)["fires"])
        for i, s in enumerate(spill_share):
            spill_cols[f"spill_{i}"] = F.count_if(rules.spill_fires(Thresholds(spill_share=s)))
        for i, g in enumerate(gc_share):
            gc_cols[f"gc_{i}"] = F.count_if(rules.gc_fires(Thresholds(gc_share=g)))
        counts = p.agg(
            *[c.alias(n) for n, c in {**skew_cols, **spill_cols, **gc_cols}.items()]
        )
        # Lay the grid out with three small explodes rather than one struct per combination,
        # so the generated code stays small whatever the grid size.
        skew = F.array(*[
            F.struct(F.lit(float(m)).alias("max_to_median"), F.lit(float(v)).alias("vs_uniform"),
                     F.col(f"skew_{i}_{j}").alias("data_skew"))
            for i, m in enumerate(max_to_median) for j, v in enumerate(vs_uniform)
        ])
        spill = F.array(*[
            F.struct(F.lit(float(s)).alias("spill_share"), F.col(f"spill_{k}").alias("spill_pressure"))
            for k, s in enumerate(spill_share)
        ])
        gc = F.array(*[
            F.struct(F.lit(float(g)).alias("gc_share"), F.col(f"gc_{l}").alias("gc_pressure"))
            for l, g in enumerate(gc_share)
        ])
        laid = (
            counts.select(F.explode(skew).alias("a"), spill.alias("spill"), gc.alias("gc"))
            .select("a", F.explode("spill").alias("b"), "gc")
            .select("a", "b", F.explode("gc").alias("c"))
        )
        return laid.select(
            "a.max_to_median", "a.vs_uniform", "b.spill_share", "c.gc_share",
            "a.data_skew", "b.spill_pressure", "c.gc_pressure",
        )


def read_parsed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parsed events stored by :meth:`EventLogAnalysis.materialized`; without any event, ``schema`` is needed."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path).select("event_log", "line_number", "bad", "kind", "event")


def read_log_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``log_files`` and ``log_lines`` stored as Parquet tables in one folder."""
    return (
        spark.read.parquet(f"{tables_dir}/log_files.parquet"),
        spark.read.parquet(f"{tables_dir}/log_lines.parquet"),
    )
