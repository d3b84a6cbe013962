"""Proofs equal those of a tree that is built one node at a time, and only unchanged rows lead to the root."""

import hashlib

import pytest
from pyspark.sql import functions as F

from stagelens.llm import merkle

SCHEMA = "doc_id long, source string, text string, proof string, node string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def written(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(level):
    """The root of ``level``, and for each of its nodes the siblings on the way there."""
    paths = [[] for _ in level]
    under = [[i] for i in range(len(level))]
    while len(level) > 1:
        runs = [range(i, min(i + 16, len(level))) for i in range(0, len(level), 16)]
        for run in runs:
            for place in run:
                for leaf in under[place]:
                    paths[leaf].append("".join(level[p] for p in run if p != place))
        level, under = ["".join(level[p] for p in run) for run in runs], [[x for p in run for x in under[p]] for run in runs]
        level = [sha(node) for node in level]
    return level[0], ["".join(path) for path in paths]


def by_hand(rows):
    groups = {}
    for row in rows:
        leaf = sha("".join(map(written, row[:3])))
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = {name: climb([leaf for *_, leaf in sorted(groups[name])]) for name in names}
    root, upper = climb([trees[name][0] for name in names])
    return sorted(
        (leaf, trees[name][0], root, sha(path + above))
        for name, above in zip(names, upper, strict=True)
        for (*_, leaf), path in zip(sorted(groups[name]), trees[name][1], strict=True)
    )


@pytest.mark.parametrize(
    "sizes",
    [{"a": 1}, {"a": 16}, {"a": 17, None: 1}, {None: 300, "b": 2, "": 1, "é": 33}, {f"s{i}": 1 + i % 3 for i in range(40)}],
    ids=str,
)
def test_proofs_equal_a_tree_built_by_hand(spark, sizes):
    rows = [(i * 7 % 1000, name, f"text {i}" * (i % 3) or None, "own", "own") for name, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    proven = merkle.with_proofs(docs.withColumn("leaf", merkle.digest("doc_id", "source", "text")))
    assert proven.columns == ["doc_id", "source", "text", "node", "leaf", "proof", "subroot", "root"]
    got = proven.select("leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("proof")), 256), merkle.folded(F.col("leaf"), F.col("proof")))
    got = [tuple(row) for row in got.collect()]
    assert sorted(row[:4] for row in got) == by_hand(rows)
    assert all(row[4] == row[2] for row in got)


def test_a_changed_row_leads_elsewhere(spark):
    docs = spark.range(100).selectExpr("id doc_id", "string(id % 3) source", "sha2(string(id), 256) leaf")
    forged = merkle.with_proofs(docs).select(F.col("root") == merkle.folded(F.sha2(F.lit("forged"), 256), F.col("proof")))
    assert [tuple(row) for row in forged.distinct().collect()] == [(False,)]


def test_odd_tables(spark):
    columns = "doc_id long, source string, leaf string"
    assert merkle.with_proofs(spark.createDataFrame([], columns)).collect() == []
    leaf = sha("same")
    repeated = merkle.with_proofs(spark.createDataFrame([(None, None, leaf)] * 3 + [(1, None, leaf)] * 2, columns)).collect()
    assert len(repeated) == 5 and {row.root for row in repeated} == {sha(leaf * 5)}


def test_lengths_and_nulls_tell_rows_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "-"), ("-", None), ("", None)], "a string, b string")
    assert rows.select(merkle.digest("a", "b")).distinct().count() == 5
