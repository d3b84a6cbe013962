"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stagelens.llm.staging import lookup, staged


def _relabel(labels: DataFrame, total: int) -> DataFrame:
    """Give each node the label of the node that its label names."""
    held = labels.groupBy("label").agg(F.count("*").alias("held"))
    step = held.join(labels.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
    return lookup(labels, step, "label", "held", total).select("node", F.col("next").alias("label"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the undirected ``links`` (a, b) with its component's smallest node.

    Returns one row (node, label) per node.  In each round every node takes
    the smallest label among its neighbours and then its label's own label,
    so labels travel twice as far each time and the rounds grow with the
    logarithm of a component's width.  Each round is staged as a table, and a
    frequent label is looked up by broadcast, so a giant component does not
    gather in one task.  No links give no rows.
    """
    there = links.select(F.col("a").alias("node"), F.col("b").alias("next"))
    back = links.select(F.col("b").alias("node"), F.col("a").alias("next"))
    both = staged(there.union(back).distinct(), "links")
    labels = staged(both.groupBy("node").agg(F.least("node", F.min("next")).alias("label")), "labels")
    total = labels.count()
    while total:
        labels = staged(_relabel(labels, total), "labels")
        beside = both.join(labels.select(F.col("node").alias("next"), "label"), "next")
        nearest = beside.groupBy("node").agg(F.min("label").alias("nearest"))
        hooked = labels.join(nearest, "node").select(
            "node", F.least("label", "nearest").alias("label"), (F.col("nearest") < F.col("label")).alias("moved")
        )
        hooked = staged(hooked, "labels")
        labels = hooked.drop("moved")
        if hooked.where("moved").isEmpty():
            break
    return labels
