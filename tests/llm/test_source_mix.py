"""Source mixing: targets against step-by-step sharing, permutations, and sums over small made-up tables."""

import random
from collections import Counter

import numpy as np
import pytest

from stagelens.llm.source_mix import mix_sources, mixed_texts, permuted, source_targets, words_taken


def shared_step_by_step(sizes, weights=(5, 2, 1)):
    """source -> target, by sharing what is over again and again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, open_ = dict.fromkeys(order, 0.0), 1.5 * sum(sizes.values()), set(order)
    while left > 1e-9 and open_:
        share = left / sum(weight[s] for s in open_)
        left = 0.0
        for s in sorted(open_, key=str):
            target[s] += share * weight[s]
        for s in list(open_):
            if target[s] >= 2 * sizes[s]:
                left += target[s] - 2 * sizes[s]
                target[s] = 2.0 * sizes[s]
                open_.discard(s)
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_step_by_step_sharing(spark, seed):
    rng = random.Random(seed)
    sizes = {s: rng.choice((0, 5, 100, rng.randrange(10_000))) for s in [None, "", "é", "Z", "a", *map(str, range(seed * 3))]}
    rows = source_targets(spark.createDataFrame(list(sizes.items()), "source string, size long")).collect()
    found = {r.source: r.target for r in rows}
    assert found == pytest.approx(shared_step_by_step(sizes))


def test_permutations_are_one_to_one():
    for size in (1, 2, 3, 17, 64, 65, 1000):
        orders = [permuted(np.arange(size), size, key) for key in (1, 2)]
        assert all(sorted(order) == list(range(size)) for order in orders)
    assert (orders[0] != orders[1]).any()


ROWS = [(i, " w\t".join(f"{i}_{j}" for j in range(i % 90)), f"s{i % 5 * (i % 3)}", "x") for i in range(400)]
ROWS += [(900, None, "s0", "x"), (901, "", None, "x"), (902, "a b c", None, "x"), (None, "no id", "s1", None), (903, "long " * 60_000, "s4", "y")]
SCHEMA = "doc_id long, text string, source string, size string"


def test_sums_come_near_targets_and_repeat_exactly(spark):
    docs = spark.createDataFrame(ROWS + ROWS[7:9], SCHEMA)
    runs = [words_taken(*mix_sources(d, block_words=16, shard_blocks=64)).collect() for d in (docs, docs.repartition(7))]
    rows = runs[0]
    assert len(rows) == len(ROWS) + 2
    assert all(r.taken <= 2 * r["size"] for r in rows)
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source] += r.taken
        targets[r.source] = r.target
    assert all(abs(taken[s] - targets[s]) <= 32 for s in targets)
    first, second = (sorted((r.doc_id or -1, r["size"], r.taken) for r in run) for run in runs)
    assert first == second


def test_texts_of_the_mix(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    texts = {r.doc_id: r.text for r in docs.collect()}
    taken = {(r.doc_id): r.taken for r in words_taken(*mix_sources(docs, block_words=16)).collect()}
    mixed = mixed_texts(docs, block_words=16).collect()
    words = Counter()
    for r in mixed:
        own = r.text.split()
        words[r.doc_id] += len(own)
        assert set(own) <= set(texts[r.doc_id].split())
    assert words == {i: n for i, n in taken.items() if n}


def test_each_text_of_the_mix_is_an_unbroken_passage(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    texts = {r.doc_id: r.text for r in docs.collect()}
    taken = Counter()
    for r in mixed_texts(docs, block_words=16).collect():
        assert r.text in texts[r.doc_id]
        taken[r.doc_id] += 1
    assert max(taken.values()) > 2


def test_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert words_taken(*mix_sources(docs)).count() == 0
    assert mixed_texts(docs).count() == 0
