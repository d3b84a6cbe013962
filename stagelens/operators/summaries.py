"""Small summaries that answer for large tables: which keys two tables share, and how long tasks took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^16 entries estimate counts within about 1 % (95 % of the time), in half a megabyte.
THETA_LOG_ENTRIES = 16
# Quantiles within about 0.4 % of the tasks, by rank, in a few kilobytes.
KLL_ENTRIES = 800


def key_sketch(rows: DataFrame, key: str = "key") -> DataFrame:
    """One row with a Theta sketch of the distinct non-null keys; store it to compare the table with others later."""
    return rows.agg(F.theta_sketch_agg(key, THETA_LOG_ENTRIES).alias("sketch"))


def key_overlap(facts: DataFrame, dims: DataFrame) -> DataFrame:
    """From two ``key_sketch`` rows, about how many keys are matched, in the facts only and in the dimensions only."""
    pair = facts.select(F.col("sketch").alias("a")).join(dims.select(F.col("sketch").alias("b")))
    parts = {
        "matched": F.theta_intersection("a", "b"),
        "facts_only": F.theta_difference("a", "b"),
        "dims_only": F.theta_difference("b", "a"),
    }
    rows = F.array(*(F.struct(F.lit(part).alias("part"), F.theta_sketch_estimate(sketch).alias("approx_keys")) for part, sketch in parts.items()))
    return pair.select(F.inline(rows))


def duration_summaries(chosen_tasks: DataFrame) -> DataFrame:
    """Per log, the number of tasks and a KLL sketch of their durations."""
    return chosen_tasks.groupBy("event_log").agg(
        F.count("*").alias("tasks"), F.kll_sketch_agg_bigint("duration_ms", KLL_ENTRIES).alias("durations")
    )


def duration_rollup(summaries: DataFrame) -> DataFrame:
    """Per application and day, the 50th, 95th and 99th percentile of task durations, from stored summaries alone.

    ``summaries`` adds ``app_name`` and ``started_at`` to the columns of
    ``duration_summaries``.  Merging sketches does not add to their error.
    """

    def quantile(rank: float) -> Column:
        return F.kll_sketch_get_quantile_bigint("merged", F.lit(rank)).cast("double")

    merged = summaries.groupBy("app_name", F.to_date("started_at").alias("day")).agg(
        F.count("*").alias("logs"), F.sum("tasks").alias("tasks"), F.kll_merge_agg_bigint("durations", KLL_ENTRIES).alias("merged")
    )
    return merged.select(
        "app_name", "day", "logs", "tasks", *(quantile(p / 100).alias(f"p{p}_ms") for p in (50, 95, 99))
    )
