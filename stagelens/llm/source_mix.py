"""Mix documents of several sources so that each source takes its share of the words."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.llm.staging import free_name, lookup, staged

WORD = r"[^ \t-\r]+"
WORD_AND_SPACE = r"[^ \t-\r]+[ \t-\r]*"
# Slots of the mix that a task fills, and shards whose shares a task draws at once.
SLOTS_PER_TASK = 1 << 16
SHARDS_PER_RUN = 1 << 10


def word_count(text: Column) -> Column:
    """The number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), total_share: float = 1.5, most_repeats: float = 2.0
) -> DataFrame:
    """How many words the mix takes of each source.

    Returns source, number, source_documents, source_size, weight and target.
    ``sizes`` holds ``source`` and ``size`` of each document.  Sources in code
    point order, null last, get the ``weights`` in turn and share
    ``total_share`` times all words by weight.  No target goes above
    ``most_repeats`` times its source's size; what is over is shared again
    among the others by weight.  That has a closed form: with the sources in
    the order in which they fill up, one level of words per weight holds for
    all that never do.  The windows without a key run over one row per source.
    """
    by_source = sizes.groupBy("source").agg(
        F.count("*").alias("source_documents"), F.sum("size").alias("source_size")
    )
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    numbered = by_source.withColumn("number", F.row_number().over(in_order) - 1).withColumn(
        "weight", F.element_at(cycle, F.col("number") % len(weights) + 1)
    )
    most = F.col("source_size") * most_repeats
    filling = Window.orderBy(most / F.col("weight"), "number")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    words_left = F.sum("source_size").over(every) * total_share - F.coalesce(F.sum(most).over(earlier), F.lit(0.0))
    levels = numbered.withColumn("level", words_left / F.sum("weight").over(later))
    level = F.max(F.when(F.col("level") <= most / F.col("weight"), F.col("level"))).over(every)
    target = F.least(most, F.coalesce(level * F.col("weight"), most))
    return levels.select("source", "number", "source_documents", "source_size", "weight", target.cast("double").alias("target"))


def _mixed_bits(values: np.ndarray, key: int) -> np.ndarray:
    values = (values + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def permuted(indexes: np.ndarray, size: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of ``range(size)``, computed for ``indexes`` alone.

    A Feistel network shuffles the next power of four; results outside the
    range go through it again, which keeps the mapping one to one.
    """
    half = np.uint64(max(1, math.ceil((size - 1).bit_length() / 2)))
    low = np.uint64((1 << int(half)) - 1)
    found = indexes.astype(np.uint64)
    outside = np.ones(len(found), dtype=bool)
    while outside.any():
        left, right = found[outside] >> half, found[outside] & low
        for turn in range(4):
            left, right = right, left ^ (_mixed_bits(right, (4 * key + turn) % (1 << 63)) & low)
        found[outside] = left << half | right
        outside = found >= size
    return found.astype(np.int64)


def pack_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Lay each source's documents end to end and cut them into blocks of ``block_words`` words.

    ``documents`` holds ``row``, ``doc_id``, ``text_hash``, ``number`` (of the
    source) and ``size``; ids and hashes give the order.
    Returns one row for each part of a document that lies in one block: the
    columns of ``documents``, block, first_word and words.  Running sums are
    taken in about as many parts as a part has rows, so a large source is
    never summed by one task.
    """
    parts = max(1, math.isqrt(documents.count()))
    dealt = documents.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)))
    before = Window.partitionBy("number").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        dealt.groupBy("number", "part")
        .agg(F.sum("size").alias("part_size"))
        .select("number", "part", F.coalesce(F.sum("part_size").over(before), F.lit(0)).alias("part_start"))
    )
    in_part = Window.partitionBy("number", "part").orderBy("doc_id", "text_hash", "row")
    inside = in_part.rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("part_start") + F.coalesce(F.sum("size").over(inside), F.lit(0))
    placed = dealt.join(offsets, ["number", "part"]).withColumn("start", start).where("size > 0")
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))
    first = F.greatest(F.col("start"), F.col("block") * block_words)
    last = F.least(end, (F.col("block") + 1) * block_words)
    return placed.withColumn("block", F.explode(blocks)).select(
        *documents.columns, "block", (first - F.col("start")).alias("first_word"), (last - first).alias("words")
    )


def draw_blocks(targets: DataFrame, block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """Fill the mix with blocks: shard, place, number (of the source), turn, block.

    A source's share in blocks is drawn over the output shards as one
    multinomial, so every shard gets the same mix but for chance, and each
    source's total is exact.  The source's slots are numbered through all
    shards and mapped to its blocks by a pseudorandom permutation.  When all
    blocks are used, the next ``turn`` begins with a new permutation, so no
    block is taken twice before every other has been taken once.
    """
    blocks = F.ceil(F.col("source_size") / block_words)
    slots = F.round(F.col("target") * blocks / F.col("source_size")).cast("long")
    shares = staged(
        targets.where("source_size > 0").select("number", blocks.alias("blocks"), slots.alias("slots")), "shares"
    )
    total = shares.agg(F.sum("slots")).first()[0] or 0
    shards = max(1, math.ceil(total / shard_blocks))
    tasks = max(1, math.ceil(total / SLOTS_PER_TASK))
    columns = ["number", "blocks", "first_shard", "shards", "first_slot", "slots"]

    def split(largest: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
        """Draw the slots of each run of shards over parts of at most ``largest`` shards."""

        def drawn(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for frame in frames:
                for run in frame.itertuples():
                    first = np.arange(0, run.shards, largest)
                    sizes = np.minimum(largest, run.shards - first)
                    key = [seed, run.number, run.first_shard, largest]
                    slots = np.random.default_rng(key).multinomial(run.slots, sizes / run.shards)
                    before = run.first_slot + np.cumsum(slots) - slots
                    values = (run.number, run.blocks, run.first_shard + first, sizes, before, slots)
                    yield pd.DataFrame(dict(zip(columns, values, strict=True)))

        return drawn

    def fill(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part in frame.itertuples():
                turns, places = np.divmod(part.first_slot + np.arange(part.slots), part.blocks)
                for turn in np.unique(turns):
                    own = places[turns == turn]
                    key = int(np.random.SeedSequence([seed, part.number, int(turn)]).generate_state(1)[0])
                    yield pd.DataFrame(
                        {
                            "shard": part.first_shard,
                            "number": part.number,
                            "turn": turn,
                            "block": permuted(own, part.blocks, key),
                        }
                    )

    # A multinomial of multinomials is one multinomial, so a source's shards are drawn in parallel.
    runs = shares.select("number", "blocks", *(F.lit(n).cast("long").alias(c) for c, n in zip(columns[2:5], (0, shards, 0), strict=True)), "slots")
    for largest in (SHARDS_PER_RUN, 1):
        runs = runs.mapInPandas(split(largest), ", ".join(f"{c} {'int' if c == 'number' else 'long'}" for c in columns))
        runs = runs.repartition(tasks, "number", "first_shard")
    drawn = runs.mapInPandas(fill, "shard long, number int, turn long, block long")
    return drawn.withColumn("place", F.xxhash64("number", "turn", "block"))


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    block_words: int = 128,
    shard_blocks: int = 4096,
    seed: int = 17,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` to the targets of ``source_targets``.

    Returns the documents (row, doc_id, text_hash, source, size, number,
    source_size, target), one for each row of ``docs``, and the mix: one row
    for each part of a document that a block of the mix holds (shard, turn,
    place, row, doc_id, text_hash, size, first_word, words).  A shard is read
    in the order of ``place``.  Null texts and texts without words have size
    0 and no part in the mix; null sources are a source of their own.  The
    same rows give the same mix.
    """
    text, source = F.col(text_column), F.col(source_column)
    sized = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("source_key"),
        word_count(text).alias("size"),
    )
    sized = staged(sized, "sizes")
    targets = staged(source_targets(sized), "targets")
    by_key = targets.withColumn("source_key", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).drop("source", "weight")
    documents = lookup(sized, by_key, "source_key", "source_documents", sized.count()).drop("source_key", "source_documents")
    parts = pack_blocks(documents.select("row", "doc_id", "text_hash", "number", "size"), block_words)
    drawn = draw_blocks(targets, block_words, shard_blocks, seed)
    # The size of what Python code returns is unknown to Spark, which must not broadcast it.
    mix = drawn.hint("merge").join(parts, ["number", "block"]).drop("number", "block")
    return documents, mix


def mixed_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings: object) -> DataFrame:
    """``docs`` as the mix reads them: one row for each unbroken passage that it takes of a document in a turn.

    Blocks of a turn that lie side by side in a document make one passage, so
    no text joins words that are apart in the document.  A passage keeps the
    white space after its words; all other columns stay.  Documents of which
    nothing is taken go.  Rows that repeat both id and text are taken alike.
    ``settings`` are those of ``mix_sources``.
    """
    _, mix = mix_sources(docs, id_column, text_column, **settings)
    mixed_id, mixed_hash, mixed = (free_name(name, docs) for name in ("mixed_id", "mixed_hash", "mixed"))
    first, end = F.col("first_word"), F.col("first_word") + F.col("words")
    # A passage begins where no other part ends, and ends where no other part begins.
    begins = F.array_sort(F.array_except(F.collect_list(first), F.collect_list(end)))
    ends = F.array_sort(F.array_except(F.collect_list(end), F.collect_list(first)))
    passages = (
        mix.groupBy("doc_id", "text_hash", "row", "turn", "size")
        .agg(F.sum("words").alias("words"), begins.alias("begins"), ends.alias("ends"))
        .dropDuplicates(["doc_id", "text_hash", "turn"])
        .select(
            F.col("doc_id").alias(mixed_id),
            F.col("text_hash").alias(mixed_hash),
            F.struct("size", "words", F.arrays_zip("begins", "ends").alias("passages")).alias(mixed),
        )
    )
    text, taken = F.col(text_column), F.col(mixed)
    same = F.col(id_column).eqNullSafe(F.col(mixed_id)) & (F.xxhash64(text) == F.col(mixed_hash))

    def cut(words: Column) -> Column:
        return F.transform(
            taken["passages"], lambda p: F.array_join(F.slice(words, p.begins + 1, p.ends - p.begins), "")
        )

    # As the one element of an array, the words are split once and not again for each passage.
    words = F.array(F.regexp_extract_all(text, F.lit(WORD_AND_SPACE), F.lit(0)))
    whole = taken["words"] == taken["size"]
    texts = F.when(whole, F.array(text)).otherwise(F.transform(words, cut)[0])
    others = [c for c in docs.columns if c != text_column]
    return docs.join(passages, same).select(*others, F.explode(texts).alias(text_column)).select(*docs.columns)


def words_taken(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """``documents`` with ``taken``, the words that the mix takes of each, repeats counted."""
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "row", "left").withColumn("taken", F.coalesce("taken", F.lit(0)))
