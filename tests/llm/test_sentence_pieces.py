"""Encoding and decoding against the sentencepiece library, on texts made up for the tests."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from stagelens.llm.jobs import read_model
from stagelens.llm.sentence_pieces import PieceVocabulary, decode, encode

ODD = [
    None, "", " ", "   ", "a", "▁", "▁ x", "a  b   c ", "\n\n x", "a" * 3000, "ab" * 500, "日本語 テキスト", "😀😀 x",
    "<s> </s> <unk> <0x0A>", "tab\tx", "\x00a", "  lead", "ѐ 𐍈", "http://www.example.com/a?b=c&d=e" * 20, "word " * 300_000,
]


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_proto=model)


def random_texts(count):
    rng = random.Random(1)
    return ["".join(rng.choices("abeinrst ▁\nАжé日😀.,-0", k=rng.randrange(60))) for _ in range(count)]


def test_ids_and_texts_equal_the_librarys(model, library):
    texts = ODD + random_texts(3000)
    vocabulary = PieceVocabulary(model)
    ids = vocabulary.encode(texts)
    wanted = [library.encode(text or "") + [library.eos_id()] for text in texts]
    assert ids.to_pylist() == wanted
    assert vocabulary.decode(ids).to_pylist() == [library.decode(own) for own in wanted]


def test_any_ids_decode_as_in_the_library(model, library):
    rng = random.Random(2)
    drawn = [[rng.choice((rng.randrange(3, 32000), rng.randrange(3, 300))) for _ in range(rng.randrange(8))] for _ in range(5000)]
    lists = [[[], [0], [1], [1, 0]][i % 4] + own + [[], [2]][i % 2] for i, own in enumerate(drawn)]
    found = PieceVocabulary(model).decode(pa.array([*lists, None], pa.list_(pa.int32()))).to_pylist()
    assert found == [*(library.decode(own) for own in lists), None]


def test_columns(spark, library):
    shared = read_model(spark)
    docs = spark.createDataFrame(list(enumerate(ODD)), "ids int, text string").repartition(3)
    encoded = docs.select("ids", "text", encode(F.col("text"), shared).alias("pieces"))
    rows = encoded.withColumn("back", decode(F.col("pieces"), shared)).collect()
    assert len(rows) == len(ODD)
    for row in rows:
        assert row.pieces == library.encode(row.text or "") + [library.eos_id()]
        assert row.back == library.decode(row.pieces)
    assert docs.limit(0).select(encode(F.col("text"), shared)).count() == 0
