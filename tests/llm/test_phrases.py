"""Mined phrases equal a count of every phrase in memory."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stagelens.llm import phrases


def by_hand(rows, least, most=2000):
    counts, sizes = defaultdict(Counter), Counter()
    for language, text in rows:
        language = "und" if language is None else language
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[language] += len(words)
            for n in range(1, 5):
                counts[language].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    found = []
    for language, own in counts.items():
        held = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        scored = []
        for phrase, a in held.items():
            longer = (
                b for q, b in held.items() if len(q) > len(phrase) and any(q[i : i + len(phrase)] == phrase for i in range(len(q)))
            )
            if any(100 * b >= 80 * a for b in longer):
                continue
            score, _, left, right = min(
                (2_000_000 * a // (own[phrase[:k]] + own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))
            )
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            found.append((language, rank, phrase.decode(), -a, left, right, sizes[language], -score))
    return sorted(found)


def sentences(seed, count):
    draw = random.Random(seed)
    words = ["The", "a", "of", "New", "york", "times", "É", "é", "x-ray", " ", *(f"rare{i}" for i in range(300))]
    ends = [" ", " ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\x1f"]
    for _ in range(count):
        picked = draw.choices(words[:10], k=draw.randint(0, 12)) + draw.choices(words, k=3)
        yield draw.choice(["en", "fr", None]), "".join(w + draw.choice(ends) for w in picked) + draw.choice(["", "new york times"])


@pytest.mark.parametrize("most", [2000, 7])
def test_phrases_equal_a_count_in_memory(spark, most):
    rows = [*sentences(1, 1500), ("en", None), (None, ""), ("de", "only a few words"), ("en", "so so " * 50_000)]
    docs = spark.createDataFrame([(*row, "own", "own") for row in rows], "lang string, text string, phrase string, n string")
    got = phrases.collocations(docs.repartition(4), most_per_language=most)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(row) for row in got.collect()) == by_hand(rows, 30, most)


def test_frequent_hashes_are_those_of_frequent_phrases(spark):
    texts = spark.createDataFrame([("en", "a b")] * 20 + [("en", "a b c")] * 9 + [("fr", "a")] * 29, "lang string, text string")
    for ranges in (1, 50):
        # The words a and b and their pair in English, and the word a in French.
        assert phrases.frequent_hashes(texts.repartition(7), 3, 29, ranges).distinct().count() == 4
        assert phrases.frequent_hashes(texts.repartition(7), 3, 30, ranges).count() == 0


def test_no_rows_and_no_phrases(spark):
    docs = spark.createDataFrame([("en", "one two"), (None, None)], "lang string, text string")
    assert phrases.collocations(docs).collect() == phrases.collocations(docs.limit(0)).collect() == []


def test_a_trie_that_bursts_and_spills_counts_alike(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 20)
    draw = np.random.default_rng(3)
    trie, want, got = phrases.PhraseTrie(3), Counter(), Counter()
    for _ in range(50):
        grams = draw.integers(1, 9, (100, 3), dtype=np.int32)
        want.update(map(tuple, grams.tolist()))
        trie.add(grams)
        for held, counts in trie.spill(300):
            # A subtree is handed on whole, so its phrases begin alike.
            assert len({row[0] for row in held.tolist()}) == 1
            got.update(dict(zip(map(tuple, held.tolist()), counts.tolist(), strict=True)))
        assert len(trie) <= 300
    for held, counts in trie.spill(0):
        got.update(dict(zip(map(tuple, held.tolist()), counts.tolist(), strict=True)))
    assert got == want and len(trie) == 0


def test_texts_cut_into_blocks_count_alike(monkeypatch):
    texts = [text for _, text in sentences(5, 200)]
    want = None
    for text_block, word_block in ((1 << 20, 1 << 18), (7, 5)):
        monkeypatch.setattr(phrases, "TEXT_BLOCK", text_block)
        monkeypatch.setattr(phrases, "WORD_BLOCK", word_block)
        counting = phrases._Counting(4, 1, lambda hashes: hashes != 0)
        counting.add("en", texts)
        grams, counts = counting.tries["en"].rows()
        got = {" ".join(counting.words.words[i].decode() for i in row if i): n for row, n in zip(grams.tolist(), counts.tolist(), strict=True)}
        want = want or got
        assert got == want and counting.totals["en"] == sum(n for p, n in got.items() if " " not in p)


def test_runs_keep_each_prefix_in_one_partition():
    places = {}
    for words in ("one two three", "three two one"):
        # Tasks number the same words differently.
        counting = phrases._Counting(3, 5, lambda hashes: hashes != 0)
        counting.add("en", [words, "one two three. one two one. \xe9"])
        got = Counter()
        for batch in counting.spill(0):
            for row in batch.to_pylist():
                counts, held = phrases.unpack_run(row["run"])
                assert held == sorted(held)
                got.update(dict(zip(held, counts.tolist(), strict=True)))
                for phrase in held:
                    prefix = phrase.rsplit(b" ", 1)[0]
                    assert places.setdefault(prefix, row["part"]) == row["part"]
        assert got[b"one two"] == 2 + (words == "one two three") and got["\xe9".encode()] == 1
    assert len(set(places.values())) > 1
