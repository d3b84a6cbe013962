"""Helpers shared by the text operators: staged tables and joins that stay even on frequent keys."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stagelens.session import output_path

# A key counts as frequent when it holds more than one row in so many, so there are never more
# frequent keys than this and the list of them can always be broadcast.
FREQUENT_KEYS = 1000

# Rows that Spark hands to Python code at once. Whole texts are large, so the default would take
# hundreds of megabytes in each worker.
TEXTS_PER_BATCH = 1000


def use_text_batches(spark: SparkSession) -> None:
    """Make the session hand texts to Python code in small batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks that it ran,
    and later steps read the narrow table instead of repeating the work.
    """
    spark = df.sparkSession
    path = output_path(spark, "llm", f"{name}-{uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def lookup(rows: DataFrame, table: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Left-join ``table``, which has one row per ``key``, to ``rows``.

    ``size`` is the column of ``table`` that says how many of the ``total``
    rows hold the key.  Frequent keys are at most ``FREQUENT_KEYS`` and are
    matched by broadcast; their rows then take part in the shuffle under
    random slots that match nothing, so no task gathers a frequent key.
    """
    values = [c for c in table.columns if c != key]
    frequent = F.col(size) * FREQUENT_KEYS > total
    hot = table.where(frequent).select(key, F.struct(*values).alias("_hot"))
    rest = table.where(~frequent).select(key, F.lit(0).alias("_slot"), F.struct(*values).alias("_rest"))
    spread = 1 + F.pmod(F.xxhash64(*rows.columns), F.lit(1 << 20)).cast("int")
    found = F.coalesce("_hot", "_rest")
    return (
        rows.join(F.broadcast(hot), key, "left")
        .withColumn("_slot", F.when(F.col("_hot").isNull(), 0).otherwise(spread))
        .join(rest, [key, "_slot"], "left")
        .select(*rows.columns, *(found[c].alias(c) for c in values))
    )


def free_name(name: str, df: DataFrame) -> str:
    """``name``, made longer if ``df`` has a column of that name."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def only_kept(rows: DataFrame, marks: DataFrame, id_column: str, key: Column) -> DataFrame:
    """The ``rows`` that ``marks`` keeps, and only one of those that are equal in id and ``key``.

    ``marks`` has a row for each of ``rows``: its id, which may be null or
    repeated, its ``key``, which tells texts apart, and whether it is kept.
    """
    marked_id, marked_key, own_key = (free_name(name, rows) for name in ("marked_id", "marked_key", "own_key"))
    pairs = marks.toDF(marked_id, marked_key, "kept").groupBy(marked_id, marked_key)
    changed = staged(pairs.agg(F.max("kept").alias("kept"), F.count("*").alias("held")).where("not kept or held > 1"), "dropped")
    keyed = rows.withColumn(own_key, key)
    same = F.col(id_column).eqNullSafe(F.col(marked_id)) & (F.col(own_key) == F.col(marked_key))
    left = keyed.join(changed.select(marked_id, marked_key), same, "left_anti")
    repeated = changed.where("kept").select(marked_id, marked_key)
    if not repeated.isEmpty():
        left = left.union(keyed.join(repeated, same, "left_semi").dropDuplicates([id_column, own_key]))
    return left.select(*rows.columns)
