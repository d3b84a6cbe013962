"""Multiset comparison of two tables, and the check that join mitigations change nothing."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def multiset_diff(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that occur more often on one side, repeated by how much more, tagged ``left`` or ``right``.

    One shuffle: both sides are tagged +1 / -1, summed per distinct row (nulls
    group together) with partial aggregation, and only rows with a non-zero
    balance are expanded back.  A row duplicated a million times on both sides
    collapses to one counter before the shuffle.
    """
    cols = list(columns)
    tagged = left.select(*cols, F.lit(1).cast("bigint").alias("_n")).unionByName(
        right.select(*cols, F.lit(-1).cast("bigint").alias("_n"))
    )
    balance = tagged.groupBy(*cols).agg(F.sum("_n").alias("_n")).filter(F.col("_n") != 0)
    side = F.when(F.col("_n") > 0, F.lit("left")).otherwise(F.lit("right"))
    return balance.select(
        side.alias("side"),
        *cols,
        F.explode(F.sequence(F.lit(1).cast("bigint"), F.abs("_n"))).alias("_copy"),
    ).drop("_copy")


def difference_counts(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row: how many rows are only on the left and only on the right (multiset sense), and each side's rows."""
    cols = list(columns)
    tagged = left.select(*cols, F.lit(1).cast("bigint").alias("_n")).unionByName(
        right.select(*cols, F.lit(-1).cast("bigint").alias("_n"))
    )
    balance = tagged.groupBy(*cols).agg(F.sum("_n").alias("_n"), F.count_if(F.col("_n") > 0).alias("_left"), F.count("*").alias("_all"))
    return balance.agg(
        F.coalesce(F.sum("_left"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.sum(F.col("_all") - F.col("_left")), F.lit(0)).alias("right_rows"),
        F.coalesce(F.sum(F.when(F.col("_n") > 0, F.col("_n"))), F.lit(0)).cast("bigint").alias("left_only"),
        F.coalesce(F.sum(F.when(F.col("_n") < 0, -F.col("_n"))), F.lit(0)).cast("bigint").alias("right_only"),
    )


# Ranges of row hashes compared at once; each task sends at most one sum for every range.
HASH_RANGES = 1024


def differing_ranges(left: DataFrame, right: DataFrame, columns: Sequence[str], level: int = 0) -> DataFrame:
    """Ranges of row hashes in which two tables differ: ``range`` and the rows of each side.

    A range is summed up by its number of rows and the sums of the parts
    of their hashes, which don't depend on the order of rows and tell repeated
    rows apart.  So only sums are shuffled, however large the tables are.  At
    ``level`` 1, each of the ``HASH_RANGES`` ranges is split into as many again.
    """
    hashes = F.xxhash64(*(F.col(name) for name in columns))
    sides = [
        frame.select(hashes.alias("_hash"), F.lit(own).alias("_left"), F.lit(1 - own).alias("_right"))
        for frame, own in ((left, 1), (right, 0))
    ]
    # Rows of a range have part of their hash in common, so another hash of it is summed.
    check = F.xxhash64("_hash", F.lit(level))
    sign = F.col("_left") - F.col("_right")
    # Parts of 21 bits can be summed for trillions of rows.
    parts = [F.shiftrightunsigned(check, shift).bitwiseAND(F.lit((1 << 21) - 1)) for shift in (0, 21, 42)]
    sums = sides[0].union(sides[1]).groupBy(_hash_range(F.col("_hash"), level).alias("range")).agg(
        F.sum("_left").alias("left_rows"),
        F.sum("_right").alias("right_rows"),
        F.array(*(F.sum(part * sign) for part in parts)).alias("_sums"),
    )
    differs = (F.col("left_rows") != F.col("right_rows")) | F.exists("_sums", lambda total: total != 0)
    return sums.where(differs).select("range", "left_rows", "right_rows")


def _hash_range(hashes: Column, level: int) -> Column:
    return F.pmod(hashes, F.lit(HASH_RANGES ** (level + 1)))


def stored_differences(left: DataFrame, right: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of :func:`multiset_diff`, for large tables that are equal or nearly so.

    Both tables are read more than once, so they should be stored ones.  Sums
    of row hashes tell which ranges differ; these are split once more, and only
    rows of the small ranges that still differ are shuffled and compared.  If
    over an eighth of the ranges differ, the tables have too little in common
    for that, and all rows are compared at once.
    """
    cols = list(columns)
    hashes = F.xxhash64(*(F.col(name) for name in cols))
    found = [row.range for row in differing_ranges(left, right, cols).select("range").collect()]
    if len(found) > HASH_RANGES // 8:
        return multiset_diff(left, right, cols)
    near = [frame.select(*cols).where(_hash_range(hashes, 0).isin(found)) for frame in (left, right)]
    if not found:
        return multiset_diff(*near, cols)
    # At most an eighth of all small ranges, one number each.
    small = F.broadcast(differing_ranges(*near, cols, level=1).select(F.col("range").alias("_range")))
    return multiset_diff(*(frame.join(small, _hash_range(hashes, 1) == F.col("_range"), "left_semi") for frame in near), cols)


class MismatchError(RuntimeError):
    """A mitigated result differs from its baseline."""


def compare_strategies(
    baseline: DataFrame, candidates: Mapping[str, DataFrame], columns: Sequence[str]
) -> DataFrame:
    """Compare each candidate with the baseline; report every candidate, then fail on a mismatch.

    Returns ``candidate``, ``left_only``, ``right_only``, ``equal``.  The
    report has one row per candidate, so gathering it is bounded.
    """
    parts = [
        difference_counts(baseline, frame, columns).select(F.lit(name).alias("candidate"), "left_only", "right_only")
        for name, frame in candidates.items()
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    report = report.withColumn(
        "equal", (F.col("left_only") == 0) & (F.col("right_only") == 0)
    )
    rows = report.collect()
    for row in rows:
        log.info("baseline vs %s: left_only=%d right_only=%d", row.candidate, row.left_only, row.right_only)
    spark = baseline.sparkSession
    result = spark.createDataFrame(rows, report.schema)
    bad = [r.candidate for r in rows if not r.equal]
    if bad:
        raise MismatchError(f"result differs from the baseline for: {', '.join(bad)}")
    return result
