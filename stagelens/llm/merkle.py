"""Merkle trees over a dataset: one digest stands for all rows, and each row can prove that it is among them.

The rows of a group form a tree, and the groups' roots form a tree above them.
A row's proof holds the digests beside its path, with which anyone can work
out the root from the row alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.llm.staging import lookup, staged

FANOUT = 16
# Trees of groups are named by "=" and the group, or by nothing for the null group.
TOP = "/"


def digest(*values: Column | str) -> Column:
    """SHA-256 of ``values`` as text, each after its length in bytes, so that no two rows are written alike."""

    def written(value: Column | str) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(written, values)), 256)


def _joined(digests: Column) -> Column:
    return F.array_join(digests, "")


def _placed(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their ``position`` in their ``tree`` by ``order``, and the tree's ``size``.

    All tasks sort together.  Each numbers its own rows, and only the counts
    per task and tree are added up, so a tree may hold most of the rows.
    """
    ordered = staged(nodes.orderBy("tree", *order).withColumn("row_number", F.monotonically_increasing_id()), "ordered")
    ordered = ordered.withColumn("task", F.shiftright("row_number", 33))
    parts = ordered.groupBy("tree", "task").agg(F.min("row_number").alias("first"), F.count("*").alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    shift = F.coalesce(before, F.lit(0)) - F.col("first")
    parts = staged(parts.select("tree", "task", shift.alias("shift"), F.sum("held").over(tree).alias("size")), "parts")
    position = F.col("row_number") + F.col("shift")
    return ordered.join(parts, ["tree", "task"]).select(*nodes.columns, position.alias("position"), "size")


def _grown(nodes: DataFrame) -> tuple[DataFrame | None, int]:
    """The inner nodes above ``nodes`` (tree, position, size, node, digest), and the height of the highest tree.

    An inner node has the same columns and its ``members`` (node, digest).
    ``size`` is the number of nodes on its level, so 1 marks a root.
    """
    widest, height, levels = nodes.agg(F.max("size")).first()[0] or 0, 0, None
    while widest > 1:
        height += 1
        position = F.floor(F.col("position") / FANOUT)
        members = F.array_sort(F.collect_list(F.struct("position", "node", "digest")))
        runs = nodes.where("size > 1").groupBy("tree", position.alias("run"), F.ceil(F.col("size") / FANOUT).alias("runs"))
        level = runs.agg(F.transform(members, lambda m: F.struct(m.node, m.digest)).alias("members")).select(
            "tree",
            F.col("run").alias("position"),
            F.col("runs").alias("size"),
            F.struct("tree", F.lit(height).alias("level"), F.col("run").alias("position")).alias("node"),
            F.sha2(_joined(F.col("members.digest")), 256).alias("digest"),
            "members",
        )
        nodes = staged(level, "tree-level")
        levels = nodes if levels is None else levels.union(nodes)
        widest = -(-widest // FANOUT)
    return levels, height


def _beside(digests: Column, place: Column) -> Column:
    """One step of a proof: what stands before and after the digest at ``place``."""
    before, after = F.slice(digests, F.lit(1), place), F.slice(digests, place + 2, F.lit(FANOUT))
    return F.struct(_joined(before).alias("before"), _joined(after).alias("after"))


def _jumped(steps: DataFrame, height: int) -> DataFrame:
    """Extend the ``proof`` of each node from its parent up to the root, by pointer jumping.

    Each round joins the table with itself: a node appends the proof of the
    ancestor that its own proof leads to, and so looks twice as far as
    before.  Most nodes soon point at the few nodes near the root, and
    these are looked up by broadcast.
    """
    reached, total = 1, steps.count()
    while reached < height:
        held = steps.groupBy("ancestor").agg(F.count("*").alias("held"))
        above = steps.select(
            F.col("node").alias("ancestor"), F.col("ancestor").alias("next"), F.col("proof").alias("more"), F.col("subroot").alias("upper")
        )
        found = lookup(steps, held.join(above, "ancestor"), "ancestor", "held", total)
        steps = found.select(
            "node",
            F.coalesce("next", "ancestor").alias("ancestor"),
            F.when(F.col("more").isNull(), F.col("proof")).otherwise(F.concat("proof", "more")).alias("proof"),
            F.coalesce("subroot", "upper").alias("subroot"),
        )
        steps = staged(steps, "proofs")
        reached *= 2
    return steps


def with_proofs(
    rows: DataFrame, id_column: str = "doc_id", group_column: str = "source", leaf_column: str = "leaf"
) -> DataFrame:
    """``rows`` with ``proof``, ``subroot`` (of the row's group) and ``root``; all other columns stay.

    ``leaf_column`` holds each row's ``digest``.  A group's rows follow each
    other by id, then by leaf; groups by name, null first.  While a level has
    several nodes, every ``FANOUT`` neighbours are hashed into one above.
    ``proof`` is an array of steps from the leaf to the root.  Each holds the
    joined digests that stand ``before`` and ``after`` the path; both are
    empty for a node that is alone in its run.

    Null ids come first.  Rows that repeat an id each have a leaf.  A single
    row is its own root, with an empty proof.  No rows give no rows.
    Columns named like the new ones are replaced.  ``rows`` are sorted whole,
    so leave large columns out.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit(""))
    leaves = _placed(
        rows.select(
            group.alias("tree"), F.col(id_column).alias("id"), F.col(leaf_column).alias("digest"), F.struct(*rows.columns).alias("row")
        ),
        "id",
        "digest",
    )
    # A leaf that is alone in its tree is a root, which the tree of groups refers to.
    alone = F.struct("tree", F.lit(0).alias("level"), "position")
    leaves = leaves.withColumn("node", F.when(F.col("size") == 1, alone))
    columns = ["tree", "position", "size", "node", "digest"]
    inner, height = _grown(leaves.select(*columns))
    single = leaves.where("size = 1").select(*columns, F.array(F.struct("node", "digest")).alias("members"))
    inner = single if inner is None else single.union(inner)
    groups = inner.where("size = 1").select(F.lit(TOP).alias("tree"), F.col("tree").alias("group"), "node", "digest")
    top, top_height = _grown(_placed(groups, "group").select(*columns))
    highest = (groups if top is None else top.where("size = 1")).select("node", "digest").first()
    root = F.lit(highest.digest if highest else None).cast("string")

    def steps(runs: DataFrame, subroot: Column) -> DataFrame:
        member = runs.select(F.col("node").alias("ancestor"), "members", F.posexplode("members").alias("place", "member"))
        return member.select(
            "member.node", "ancestor", F.array(_beside(F.col("members.digest"), F.col("place"))).alias("proof"), subroot.alias("subroot")
        )

    above_leaves = F.col("node.level") > 1
    upward = steps(inner.where(above_leaves), F.lit(None).cast("string"))
    if top is not None:
        upward = upward.union(steps(top, F.col("member.digest")))
    paths = _jumped(staged(upward, "steps"), height + top_height - 1)

    # All leaves of a run share what lies above it, so they take part in the last jump only.
    runs = inner.where(~above_leaves).select("node", F.col("members.digest").alias("digests"))
    ends = runs.join(paths, "node", "left").drop("ancestor")
    run = F.struct("tree", F.lit(1).alias("level"), F.floor(F.col("position") / FANOUT).alias("position"))
    own = F.array(_beside(F.col("digests"), (F.col("position") % FANOUT).cast("int")))
    upper = F.coalesce("proof", F.array().cast("array<struct<before:string,after:string>>"))
    return (
        leaves.select("row", "position", "size", F.coalesce("node", run).alias("node"))
        .join(ends, "node")
        .select(
            *(F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("proof", "subroot", "root")),
            F.when(F.col("size") > 1, F.concat(own, upper)).otherwise(upper).alias("proof"),
            F.coalesce("subroot", root).alias("subroot"),
            root.alias("root"),
        )
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and its ``proof`` lead to; the row is unchanged if this is the known root."""
    return F.aggregate(proof, leaf, lambda below, step: F.sha2(F.concat(step.before, below, step.after), 256))


def siblings(proof: Column) -> Column:
    """All digests of a ``proof``, joined from the leaf to the root."""
    return _joined(F.transform(proof, lambda step: F.concat(step.before, step.after)))
