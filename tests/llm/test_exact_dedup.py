"""Exact deduplication on small rows made up for the tests."""

import hashlib
import re

from stagelens.llm.exact_dedup import drop_copies, mark_copies
from stagelens.llm.simhash import drop_near_copies


def expected(rows):
    """Brute force: doc_id -> (keep_id, group_size)."""
    texts = [(i, re.sub(r"[ \t-\r]+", " ", t or "")) for i, t in rows]
    found = {}
    for i, text in texts:
        ids = [j for j, other in texts if other == text]
        known = [j for j in ids if j is not None]
        found[i] = (min(known) if known else None, len(ids), hashlib.sha256(text.encode()).hexdigest())
    return found


ODD = [
    (9, "one  two\tthree"),
    (4, "one two three"),
    (5, "one two three "),
    (6, " one two three"),
    (7, "one two three"),
    (8, None),
    (3, ""),
    (2, " \n\t"),
    (1, " "),
    (11, "long " * 50_000),
    (12, "long  " * 50_000),
    (13, "Long " * 50_000),
    (None, "one\x0btwo\x0cthree"),
]


def test_groups_match_brute_force(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string").repartition(5)
    found = {r.doc_id: (r.keep_id, r.group_size, r.text_sha256) for r in mark_copies(docs).collect()}
    assert found == expected(ODD)


def test_a_hot_text_over_many_partitions(spark):
    rows = [(i, "the same text" if i % 3 else f"text {i}") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(40)
    kept = {r.doc_id for r in mark_copies(docs).where("kept").collect()}
    assert kept == {1} | {i for i in range(3000) if i % 3 == 0}


def test_drop_copies_keeps_all_columns_and_whole_texts(spark):
    rows = [(1, "a  b", "x", 0), (2, "a b", "y", 0), (3, None, None, None), (None, "a b", "z", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string, salt int")
    assert {tuple(r) for r in drop_copies(docs).collect()} == {rows[0], rows[2]}


def test_a_row_without_id_stays_when_alone_and_empty_tables_work(spark):
    docs = spark.createDataFrame([(None, "alone"), (1, "b")], "doc_id long, text string")
    assert mark_copies(docs).where("kept").count() == 2
    assert drop_copies(docs).count() == 2
    assert mark_copies(docs.limit(0)).count() == 0
    assert drop_copies(docs.limit(0)).count() == 0


def test_only_copies_go_where_ids_are_missing_or_repeated(spark):
    rows = [(1, "a b"), (None, "a b"), (None, "alone"), (2, "a b"), (2, "unique"), (3, "again"), (3, "again"), (None, "c"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    for drop in (drop_copies, drop_near_copies):
        kept = sorted((str(r.doc_id), r.text) for r in drop(docs).collect())
        assert kept == [("1", "a b"), ("2", "unique"), ("3", "again"), ("None", "alone"), ("None", "c")]
