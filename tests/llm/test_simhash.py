"""SimHash fingerprints and links against brute force, on small rows made up for the tests."""

import random
import re

import pytest
import xxhash

from stagelens.llm import simhash
from stagelens.llm.components import connected_components
from stagelens.llm.simhash import fingerprint, near_copy_groups, near_links


def slow_fingerprint(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(values):
    """value -> smallest value reachable in steps of two bits at most."""
    label = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in label:
            for b in label:
                if (a ^ b).bit_count() <= 2 and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def signed(value):
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_match_the_definition():
    texts = [None, "", " \t", "One", "one TWO", "É É é a b", "a b c d", "x y z x y z x y z", "w " * 70_000]
    texts += [" ".join(random.Random(i).choices("the of and a b C D".split(), k=i)) for i in range(40)]
    for text in texts:
        for width in (1, 3):
            assert fingerprint(text, width) == signed(slow_fingerprint(text, width)), text


@pytest.mark.parametrize("largest_bucket", [0, 2, 32])
def test_links_join_what_is_two_bits_apart_and_nothing_else(spark, monkeypatch, largest_bucket):
    monkeypatch.setattr(simhash, "LARGEST_BUCKET", largest_bucket)
    rng = random.Random(7)
    values = set()
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(rng.choice((1, 2, 12))):
            values.add(value)
            for _ in range(rng.choice((1, 2, 2, 3))):
                value ^= 1 << rng.randrange(64)
    wanted = slow_components(values)
    table = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    labels = {r.node: r.label for r in connected_components(near_links(table)).collect()}
    groups = {}
    for value in values:
        groups.setdefault(labels.get(signed(value), signed(value)), set()).add(wanted[value])
    assert all(len(g) == 1 for g in groups.values())
    assert len(groups) == len(set(wanted.values()))


def test_a_dense_group_is_one_component(spark):
    values = [0] + [1 << a for a in range(63)] + [1 << a | 1 << b for a in range(63) for b in range(a)]
    links = near_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"))
    assert links.count() <= 65 * len(values)
    labels = connected_components(links).collect()
    assert {r.label for r in labels} == {0} and len(labels) == len(values)


def test_a_long_chain_is_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(200)], "a long, b long")
    assert {r.label for r in connected_components(chain).collect()} == {0}


def test_groups_of_odd_rows(spark):
    rows = [(5, None, 1), (3, "", 2), (4, "  ", 3), (8, "a b c d e", 4), (7, "A b\tc d E", 5), (9, "quite another text", 6)]
    docs = spark.createDataFrame(rows + [rows[0]], "doc_id long, text string, fingerprint int").repartition(4)
    found = sorted((r.doc_id, r.component_id) for r in near_copy_groups(docs).collect())
    assert found == [(3, 3), (4, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 9)]
    assert near_copy_groups(docs.limit(0)).count() == 0
