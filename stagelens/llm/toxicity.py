"""Toxicity scores from character n-grams scaled by naive Bayes log-count ratios."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.llm.characters import blocks, gram_hashes
from stagelens.llm.staging import staged

TOXIC_FROM = 0.3
GRAM = 4
# A bit map of this size says which n-grams are worth looking up.
HINTS = 1 << 16


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram hashes with their weights, and the score of a text without any of them."""

    grams: np.ndarray
    weights: np.ndarray
    base: float

    def presence(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Which text has which n-gram: places of texts and of n-grams, each pair once."""
        hints = np.zeros(HINTS, dtype=bool)
        hints[self.grams & np.uint64(HINTS - 1)] = True
        found = [np.zeros(0, dtype=np.int64)]
        for codes, starts, owners in blocks(texts, GRAM):
            grams = gram_hashes(codes, GRAM)
            near = np.flatnonzero(hints[grams & np.uint64(HINTS - 1)])
            places = np.minimum(np.searchsorted(self.grams, grams[near]), len(self.grams) - 1)
            same = self.grams[places] == grams[near]
            texts_of = owners[np.searchsorted(starts, near[same], side="right") - 1]
            found.append(np.unique(texts_of * len(self.grams) + places[same]))
        return np.divmod(np.unique(np.concatenate(found)), max(1, len(self.grams)))

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The chance that each text is toxic."""
        sums = np.full(len(texts), self.base)
        if len(self.grams):
            rows, places = self.presence(texts)
            np.add.at(sums, rows, self.weights[places])
        return 1 / (1 + np.exp(-np.clip(sums, -500, 500)))


def _count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each n-gram, the toxic and the clean documents of a batch that have it."""
    for batch in batches:
        texts, labels = batch.column(0).to_pylist(), np.array(batch.column(1).to_pylist(), dtype=bool)
        held: list[np.ndarray] = [np.zeros(0, dtype=np.uint64)] * len(texts)
        for codes, starts, owners in blocks(texts, GRAM):
            for owner, own in zip(owners, np.split(gram_hashes(codes, GRAM), starts[1:]), strict=True):
                own = np.unique(own)
                held[owner] = np.union1d(held[owner], own) if len(held[owner]) else own
        for toxic in (True, False):
            grams = [own for own, label in zip(held, labels, strict=True) if label == toxic]
            if grams:
                values, counts = np.unique(np.concatenate(grams), return_counts=True)
                none = np.zeros_like(counts)
                yield pa.RecordBatch.from_pydict(
                    {"gram": values.view(np.int64), "toxic": counts if toxic else none, "clean": none if toxic else counts}
                )


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression by Newton's method; the last one is the intercept's."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    ridge = np.full(design.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(rounds):
        chances = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (labels - chances) - ridge * weights
        bend = (design * (chances * (1 - chances))[:, None]).T @ design + np.diag(ridge + 1e-9)
        step = np.linalg.solve(bend, slope)
        weights += step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    training_rows: int = 10_000,
    features: int = 300,
    penalty: float = 1.0,
) -> ToxicityModel:
    """Train on ``docs`` with ``labels`` (id, label 0 or 1); null labels and ids are ignored.

    The classifier is fitted on about ``training_rows`` labelled documents,
    chosen by a hash of their ids, or on all if there are fewer.  An n-gram's
    log-count ratio compares how often toxic and clean documents have it.
    The ``features`` n-grams whose ratios stand out most from chance become
    the inputs of a logistic regression, each scaled by its ratio.  Without
    labels of both kinds, every text gets the share of toxic labels.
    """
    usable = labels.select(F.col(id_column).alias("_id"), F.col("label").cast("int").alias("_label")).dropna()
    share = training_rows / max(1, usable.count())
    drawn = staged(usable.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 30)) < min(1.0, share) * (1 << 30)), "labels")
    texts = docs.select(F.col(id_column).alias("_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(drawn), "_id").select("text", F.col("_label").alias("label"))
    sample = staged(sample, "training-texts")
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        odds = (toxic + 1) / (clean + 9)
        return ToxicityModel(np.zeros(0, dtype=np.uint64), np.zeros(0), float(np.log(odds)))
    counts = sample.mapInArrow(_count_documents, "gram long, toxic long, clean long").groupBy("gram")
    ratio = F.log((F.col("toxic") + 1) / F.lit(toxic + 2)) - F.log((F.col("clean") + 1) / F.lit(clean + 2))
    spread = F.sqrt(1 / (F.col("toxic") + 1) + 1 / (F.col("clean") + 1))
    kept = (
        counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .select("gram", ratio.alias("ratio"), F.abs(ratio / spread).alias("weight"))
        .orderBy(F.desc("weight"), "gram")
        .limit(features)
        .toPandas()
    )
    grams = kept["gram"].to_numpy().view(np.uint64)
    order = np.argsort(grams)
    chosen = ToxicityModel(grams[order], np.zeros(len(grams)), 0.0)
    ratios = kept["ratio"].to_numpy()[order]

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [[] for _ in range(batch.num_rows)]
            for row, place in zip(*chosen.presence(batch.column(0).to_pylist()), strict=True):
                held[row].append(int(place))
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(held, pa.list_(pa.int32()))], ["label", "held"])

    rows = sample.mapInArrow(describe, "label int, held array<int>").collect()
    inputs = np.zeros((len(rows), len(grams)), dtype=np.float32)
    for own, row in zip(inputs, rows, strict=True):
        own[row.held] = 1
    weights = fit_logistic(inputs * ratios, np.array([row.label for row in rows], dtype=float), penalty)
    return ToxicityModel(chosen.grams, weights[:-1] * ratios, float(weights[-1]))


def toxicity_of(text: Column, model: Broadcast[ToxicityModel]) -> Column:
    """The chance, from 0 to 1, that ``text`` is toxic; null counts as empty."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.value.scores(texts.to_pylist()), pa.float64())

    return score(text)
