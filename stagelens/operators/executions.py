"""Queries of an application, told apart by their plans, and their stages from run to run."""

from __future__ import annotations

import hashlib
import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.functions.columns import as_long

# Numbers that Spark gives out anew in every run: of expressions (#12) and of plans (plan_id=7).
RUN_NUMBERS = re.compile(r"(#|plan_id=)\d+")


def plan_hash(plan: str | None) -> str | None:
    """A hash of a plan tree's node names and descriptions that stays the same from run to run.

    ``plan`` is the JSON text of the tree's root; a missing plan gives null.
    """
    if plan is None:
        return None
    digest = hashlib.sha256()
    left = [(0, json.loads(plan))]
    while left:
        depth, node = left.pop()
        told = [RUN_NUMBERS.sub(r"\1", str(node.get(name))) for name in ("nodeName", "simpleString")]
        digest.update(json.dumps([depth, *told]).encode())
        left += [(depth + 1, child) for child in reversed(node.get("children") or [])]
    return digest.hexdigest()


def _plan_hashes(plans: Column) -> Column:
    @F.arrow_udf("string")
    def hashes(batch: pa.Array) -> pa.Array:
        return pa.array([plan_hash(plan) for plan in batch.to_pylist()], pa.string())

    return hashes(plans)


def stage_places(query_starts: DataFrame, started_jobs: DataFrame) -> DataFrame:
    """Where each stage stands in its run: plan, repeat, place.

    ``plan`` is the hash of its query's plan, ``repeat`` counts the queries
    of equal plans in one log by their ids, and ``place`` counts the stages of
    all jobs of the query, skipped ones too.  A stage that several queries
    list belongs to the first of them.
    """
    event = F.col("event")
    queries = (
        query_starts.select("event_log", "line_number", as_long(event["executionId"], None).alias("execution_id"), event["sparkPlanInfo"].alias("tree"))
        .filter("execution_id is not null")
        .groupBy("event_log", "execution_id")
        .agg(F.max_by("tree", "line_number").alias("tree"))
        .select("event_log", "execution_id", F.coalesce(_plan_hashes(F.col("tree")), F.lit("")).alias("plan"))
    )
    alike = Window.partitionBy("event_log", "plan").orderBy("execution_id")
    queries = queries.withColumn("repeat", F.row_number().over(alike))
    query = ["event_log", "execution_id"]
    stages = started_jobs.select(*query, F.explode("stage_ids").alias("stage_id")).distinct()
    stages = stages.withColumn("place", F.row_number().over(Window.partitionBy(*query).orderBy("stage_id")))
    first = F.min_by(F.struct("plan", "repeat", "place"), "execution_id").alias("first")
    return stages.join(queries, query).groupBy("event_log", "stage_id").agg(first).select("event_log", "stage_id", "first.*")


def compare_runs(app_starts: DataFrame, places: DataFrame, times: DataFrame) -> DataFrame:
    """Each stage's ``wall_ms`` beside that of the same stage in the application's run before.

    Stages are the same if they have the same place in queries of equal
    plans, whatever their ids.  ``previous_wall_ms`` is null for a stage that
    was skipped in the run before, and ``previous_stage_id`` for one that it
    did not have.  Only rows per stage are shuffled, never tasks.
    """
    in_turn = Window.partitionBy("app_name").orderBy("started_at", "event_log")
    runs = app_starts.select("app_name", "event_log", F.lag("event_log").over(in_turn).alias("previous_event_log"))
    timed = places.join(times, ["event_log", "stage_id"], "left")
    same = ["previous_event_log", "plan", "repeat", "place"]
    before = timed.select(
        F.col("event_log").alias("previous_event_log"),
        *same[1:],
        F.col("stage_id").alias("previous_stage_id"),
        F.col("wall_ms").alias("previous_wall_ms"),
    )
    return (
        timed.filter("wall_ms is not null")
        .join(runs, "event_log")
        .join(before, same, "left")
        .select(
            "app_name",
            "event_log",
            "stage_id",
            "wall_ms",
            "previous_event_log",
            "previous_stage_id",
            "previous_wall_ms",
            F.try_divide(F.col("wall_ms").cast("double"), F.col("previous_wall_ms").cast("double")).alias("ratio"),
        )
    )
