"""Language identification with one Bloom filter that answers for all languages at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stagelens.llm.characters import blocks, gram_hashes

UNDETERMINED = "und"
GRAM = 3
SLOTS = 1 << 18
# Bits of an n-gram's hash that choose its slots.
SHIFTS = (np.uint64(16), np.uint64(40))
LANGUAGES_PER_MASK = 64


# Scripts with thousands of characters begin here. Few of their n-grams are frequent, but their characters are.
MANY_CHARACTERS = 0x2E80


def _grams(codes: np.ndarray) -> np.ndarray:
    """The hash of each n-gram, or of its middle character alone in scripts with thousands of characters."""
    middle = codes[GRAM // 2 : len(codes) - GRAM // 2]
    grams, alone = gram_hashes(codes, GRAM), middle >= MANY_CHARACTERS
    grams[alone] = gram_hashes(middle[alone], 1)
    return grams


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams >> shift) & np.uint64(SLOTS - 1) for shift in SHIFTS]


@dataclass(frozen=True)
class LanguageFilter:
    """Bit-sliced Bloom filters: slot s of ``masks`` has a bit for each language that set it."""

    languages: list[str]
    masks: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilter:
        """The filter that holds the given n-gram hashes of each language."""
        languages = sorted(grams)
        masks = np.zeros((-(-len(languages) // LANGUAGES_PER_MASK), SLOTS), dtype=np.uint64)
        for place, language in enumerate(languages):
            word, bit = divmod(place, LANGUAGES_PER_MASK)
            for slots in _slots(grams[language]):
                masks[word, slots] |= np.uint64(1 << bit)
        return cls(languages, masks)

    def _bits(self, masks: np.ndarray, word: int) -> Iterator[np.ndarray]:
        held = len(self.languages) - word * LANGUAGES_PER_MASK
        for bit in range(min(LANGUAGES_PER_MASK, held)):
            yield (masks >> np.uint64(bit)).astype(np.uint8) & 1

    def false_positives(self) -> np.ndarray:
        """Per language, the chance that a foreign n-gram is taken for one of its own."""
        filled = [bits.mean() for word, masks in enumerate(self.masks) for bits in self._bits(masks, word)]
        return np.array(filled) ** len(SHIFTS)

    def shares(self, texts: list[str | None]) -> np.ndarray:
        """Per text and language, the share of the text's n-grams that the language has.

        One look-up of an n-gram gives the mask of all languages that contain
        it.  The counts per language are then freed of the expected number of
        false positives.
        """
        counts = np.zeros((len(texts), len(self.languages)))
        totals = np.zeros(len(texts))
        for codes, starts, owners in blocks(texts, GRAM):
            grams = _grams(codes)
            np.add.at(totals, owners, np.diff(np.append(starts, len(grams))))
            first, second = _slots(grams)
            place = 0
            for word, masks in enumerate(self.masks):
                for bits in self._bits(masks[first] & masks[second], word):
                    np.add.at(counts[:, place], owners, np.add.reduceat(bits, starts, dtype=np.int64))
                    place += 1
        by_chance = self.false_positives()
        return np.clip((counts / totals[:, None] - by_chance) / (1 - by_chance), 0, 1)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and the share of n-grams that speaks for it."""
        known = np.array([any(map(str.isalpha, text or "")) for text in texts], dtype=bool)
        if not self.languages or not len(texts):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        shares = self.shares(texts)
        best = shares.argmax(axis=1)
        names = [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)]
        return names, np.where(known, shares.max(axis=1), 0.0)


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[str]] = {}
        for language, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            texts.setdefault(language, []).append(text)
        for language, own in texts.items():
            for codes, _, _ in blocks(own, GRAM):
                grams, counts = np.unique(_grams(codes), return_counts=True)
                yield pa.RecordBatch.from_pydict(
                    {"lang": pa.array([language] * len(grams)), "gram": grams.view(np.int64), "n": counts}
                )


def learn_languages(
    labelled: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    lang_column: str = "lang",
    documents_per_language: int = 5000,
    least_share: float = 1e-4,
) -> LanguageFilter:
    """Build the filter from ``labelled`` documents; rows without text or language are ignored.

    A language is learned from about ``documents_per_language`` documents,
    chosen by a hash of their id, or from all if it has fewer.  It keeps the
    n-grams that make up ``least_share`` of its text, so there are at most
    ``1 / least_share`` of them, whatever the size of the corpus.  In scripts
    with thousands of characters, such as Chinese, each character counts alone.
    """
    rows = labelled.select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text"), F.xxhash64(id_column).alias("draw")
    ).where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilter.build({})
    drawn = F.lit(False)
    for language, size in sizes.items():
        share = min(1.0, documents_per_language / size)
        drawn |= (F.col("lang") == language) & (F.pmod("draw", F.lit(1 << 30)) < int(share * (1 << 30)))
    counts = (
        rows.where(drawn)
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    counts = counts.checkpoint()
    totals = {r.lang: r.n for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()}
    common = F.lit(False)
    for language, total in totals.items():
        common |= (F.col("lang") == language) & (F.col("n") >= least_share * total)
    found = counts.where(common).select("lang", "gram").toPandas()
    return LanguageFilter.build({k: v.to_numpy().view(np.uint64) for k, v in found.groupby("lang")["gram"]})


def language_of(text: Column, model: Broadcast[LanguageFilter]) -> Column:
    """The language of ``text``, as a struct of ``lang`` and ``score``.

    ``score`` is the share of the text's n-grams known in that language, from
    0 to 1.  A text that is null or has no letter gets ``und`` and 0.
    """

    @F.arrow_udf("lang string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = model.value.predict(texts.to_pylist())
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["lang", "score"])

    return identify(text)
