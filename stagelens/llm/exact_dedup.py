"""Exact deduplication of documents that differ at most in white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.llm.staging import lookup, staged

# Runs of ASCII white space, but for single spaces, which stay as they are.
WHITE_SPACE = r"[\t-\r][ \t-\r]*| [ \t-\r]+"
# Salts of a digest group: copies are merged in so many places before the last merge.
SALTS = 16


def normalised(text: Column) -> Column:
    """``text`` with each run of ASCII white space turned into one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def copy_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of two or more equal documents: text_sha256, keep_id, group_size.

    Copies are merged in three steps, each of which compares the whole text
    and not only its digest.  Every task first merges the copies it has read.
    The survivors of a text meet in one of ``SALTS`` groups, chosen by task,
    and the winners of these groups meet last.  However many copies a text
    has, the last step sees ``SALTS`` rows of it at most.
    """
    texts = docs.select(F.col(id_column).alias("id"), normalised(F.col(text_column)).alias("content"))
    by_task = F.pmod(F.spark_partition_id(), F.lit(SALTS))
    salted = (
        texts.select("id", "content", F.sha2("content", 256).alias("text_sha256"), by_task.alias("salt"))
        .groupBy("text_sha256", "content", "salt")
        .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    return (
        salted.groupBy("text_sha256", "content")
        .agg(F.min("id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .where("group_size > 1")
        .drop("content")
    )


def mark_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Say of every document which equal document stays.

    Returns one row per row of ``docs``: the id, ``keep_id`` (the smallest id
    among equal texts), ``group_size``, ``kept`` and ``text_sha256``, the
    digest of the text with its white space normalised.  A null text equals
    an empty one.  Rows that repeat an id stay or go together.  A row without
    an id stays only if no equal text has an id.  Other columns are ignored.
    """
    groups = staged(copy_groups(docs, id_column, text_column), "copies")
    rows = docs.select(id_column, F.sha2(normalised(F.col(text_column)), 256).alias("text_sha256"))
    marked = lookup(rows, groups, "text_sha256", "group_size", docs.count())
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col(id_column)).otherwise(F.col("keep_id"))
    return marked.select(
        id_column,
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col(id_column)).alias("kept"),
        "text_sha256",
    )


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, one with the smallest id; all columns are kept.

    Copies are merged in the steps of ``copy_groups``.  Whole rows take part,
    so no join has to bring them back.  A text is carried beside its
    normalised form only where the two differ.
    """
    text, content = F.col(text_column), normalised(F.col(text_column))
    order = F.struct(F.col(id_column).isNull(), F.col(id_column), F.xxhash64(text))
    own = F.when(~text.eqNullSafe(content), F.struct(text.alias("text")))
    others = [c for c in docs.columns if c != text_column]
    row = F.struct(order.alias("order"), F.struct(F.lit(0), *others).alias("others"), own.alias("own"))
    best = F.min_by("row", "row.order").alias("row")
    by_task = F.pmod(F.spark_partition_id(), F.lit(SALTS))
    rows = docs.select(F.sha2(content, 256).alias("digest"), content.alias("content"), by_task.alias("salt"), row.alias("row"))
    left = rows.groupBy("digest", "content", "salt").agg(best).groupBy("digest", "content").agg(best)
    whole = F.when(F.col("row.own").isNull(), F.col("content")).otherwise(F.col("row.own.text"))
    return left.select(*((whole if c == text_column else F.col("row.others")[c]).alias(c) for c in docs.columns))
