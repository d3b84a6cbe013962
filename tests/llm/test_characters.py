"""Character n-grams of texts that are read in parts, against those of whole texts."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from stagelens.llm import characters, toxicity


def grams(texts, n):
    found = Counter()
    for codes, starts, owners in characters.blocks(texts, n, letters_only=False):
        for owner, part in zip(owners, np.split(np.arange(len(codes) - n + 1), starts[1:]), strict=True):
            found.update((int(owner), "".join(map(chr, codes[i : i + n]))) for i in part)
    return found


@pytest.mark.parametrize("block", [1, 2, 5, 8, 1000])
def test_ngrams_do_not_depend_on_where_a_text_is_cut(monkeypatch, block):
    monkeypatch.setattr(characters, "BLOCK", block)
    texts = ["", "a", None, "eight ch", "a longer text, Ünïcode 漢字 too", "xy", "ends here....."]
    for n in (3, 4):
        wanted, edge = Counter(), " " * (n - 1)
        for owner, text in enumerate(texts):
            padded = edge + (text or "").lower() + edge
            wanted.update((owner, padded[i : i + n]) for i in range(len(padded) - n + 1))
        assert grams(texts, n) == wanted


def test_a_text_read_in_parts_counts_once_per_ngram(monkeypatch):
    monkeypatch.setattr(characters, "BLOCK", 8)
    batch = pa.RecordBatch.from_pydict({"text": ["grumble " * 20, "grumble"], "label": [1, 0]})
    for found in toxicity._count_documents(iter([batch])):
        assert max(found["toxic"].to_pylist() + found["clean"].to_pylist()) == 1
