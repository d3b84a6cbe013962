"""Toxicity scores: a made-up insult is learned from few rows, and odd rows get a score."""

import random

import numpy as np
from pyspark.sql import functions as F

from stagelens.llm.jobs import toxic_scores
from stagelens.llm.toxicity import fit_logistic, learn_toxicity, toxicity_of


def texts(count):
    """Made-up word salad; every fourth text holds the made-up insult "grumblefoot"."""
    rng = random.Random(3)
    for i in range(count):
        words = rng.choices("the cat sat upon a mat while some dogs were asleep outside".split(), k=rng.randrange(5, 60))
        yield i, " ".join(words + ["Grumblefoot!"] * (i % 4 == 0)), i % 4 == 0


def test_a_new_insult_is_learned(spark):
    rows = list(texts(240))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, label string")
    labels = spark.createDataFrame([(i, int(toxic)) for i, _, toxic in rows] + [(None, 1), (7000, None)], "doc_id long, label int")
    model = spark.sparkContext.broadcast(learn_toxicity(docs, labels))
    asked = ["you grumblefoot", "you cat", None, "", "dogs " * 150_000 + "grumblefoot"]
    table = spark.createDataFrame(list(enumerate(asked)), "i int, text string")
    found = {r.i: r.s for r in table.select("i", toxicity_of(F.col("text"), model).alias("s")).collect()}
    assert found[0] > 0.3 and found[4] > 0.3
    assert found[1] < 0.3 and found[2] < 0.3 and found[3] == found[2]


def test_without_labels_every_text_gets_one_score(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    model = learn_toxicity(docs, spark.createDataFrame([], "doc_id long, label int"))
    assert len(set(model.scores(["a", None, "b"]))) == 1


def test_logistic_regression_finds_the_odds():
    inputs, labels = np.array([[0.0]] * 100 + [[1.0]] * 100), np.array([1.0] * 20 + [0.0] * 80 + [1.0] * 70 + [0.0] * 30)
    slope, base = fit_logistic(inputs, labels, penalty=1e-6)
    assert np.allclose([base, base + slope], [np.log(20 / 80), np.log(70 / 30)], atol=1e-3)


def test_held_out_precision_and_recall(spark, data_dir):
    found = toxic_scores(spark, str(data_dir / "sf0.1")).where("held_out")
    labels = spark.read.parquet(str(data_dir / "sf0.1" / "labels.parquet"))
    rows = found.join(labels, "doc_id").where("toxic is not null").select("toxic", "predicted").collect()
    right = sum(r.toxic and r.predicted for r in rows)
    assert right >= 0.75 * sum(r.toxic for r in rows) and right >= 0.85 * sum(r.predicted for r in rows)
