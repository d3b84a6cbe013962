"""Language identification: the filter's answers, odd rows, and accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from stagelens.llm.characters import BLOCK, blocks, gram_hashes
from stagelens.llm.jobs import languages
from stagelens.llm.language_id import LanguageFilter, language_of, learn_languages

# Made-up training sentences.
ENGLISH = "the cat and the dog went with them to the other house where they thought of nothing"
GERMAN = "der hund und die katze gingen nicht zusammen in das schöne haus und schliefen sich aus"


def grams_of(text):
    return np.unique(np.concatenate([gram_hashes(codes, 3) for codes, _, _ in blocks([text], 3)]))


def test_every_text_has_its_own_ngrams():
    texts = ["abc", "", None, "Zebra 7", "x" * (BLOCK + 5)]
    found = {i: set() for i in range(len(texts))}
    for codes, starts, owners in blocks(texts, 3):
        grams = gram_hashes(codes, 3)
        for owner, own in zip(owners, np.split(grams, starts[1:]), strict=True):
            found[int(owner)] |= set(own.tolist())
    for i, text in enumerate(texts):
        assert found[i] == set(grams_of(text).tolist())


def test_one_lookup_answers_for_more_languages_than_a_mask_has_bits():
    names = [f"l{i:03}" for i in range(150)]
    own = {name: grams_of(f"{ENGLISH} {name[1:]}".translate(str.maketrans("0123456789", "qwxyzjkvbg"))) for name in names}
    shares = LanguageFilter.build(own).shares([ENGLISH])
    assert shares.shape == (1, 150) and (shares > 0.9).all()


def test_false_positives_are_taken_off():
    rng = np.random.default_rng(1)
    crowded = LanguageFilter.build({"a": rng.integers(0, 1 << 63, 150_000).astype(np.uint64), "b": grams_of(GERMAN)})
    assert crowded.false_positives()[0] > 0.3
    names, scores = crowded.predict([GERMAN])
    assert names == ["b"] and scores[0] > 0.99
    assert crowded.shares([GERMAN * 3])[0, 0] < 0.25


def test_odd_rows(spark):
    rows = [(1, ENGLISH, "en", "x"), (2, GERMAN, "de", "y"), (3, None, "en", "z"), (None, ENGLISH, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    model = spark.sparkContext.broadcast(learn_languages(docs))
    texts = [ENGLISH, GERMAN, None, "", "12 + 3!", "7 katzen " * 200_000]
    asked = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = {r.i: r.f for r in asked.select("i", language_of(F.col("text"), model).alias("f")).collect()}
    assert [found[i].lang for i in range(6)] == ["en", "de", "und", "und", "und", "de"]
    assert [found[i].score for i in (2, 3, 4)] == [0, 0, 0]
    nothing = spark.sparkContext.broadcast(learn_languages(docs.limit(0)))
    assert asked.select(language_of(F.col("text"), nothing).alias("f")).where("f.lang != 'und'").count() == 0


def test_scripts_with_thousands_of_characters(spark):
    # Made-up texts: frequent and rare characters of two scripts, in any order.
    draw = np.random.default_rng(4)

    def text(first):
        places = 3000 * draw.random(400) ** 3
        return "".join(chr(first + int(place)) for place in places)

    rows = [(i, text(0x4E00 if i % 2 else 0xAC00), "zh" if i % 2 else "ko") for i in range(400)]
    docs = spark.createDataFrame([*rows, (400, ENGLISH, "en")], "doc_id long, text string, lang string")
    names, scores = learn_languages(docs).predict([text(0x4E00), text(0xAC00), ENGLISH])
    assert names == ["zh", "ko", "en"] and min(scores) > 0.7


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_held_out_accuracy(spark, data_dir, scale):
    found = languages(spark, str(data_dir / scale))
    truth = spark.read.parquet(str(data_dir / scale / "documents.parquet")).select("doc_id", "lang")
    right = found.where("held_out").join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.97
