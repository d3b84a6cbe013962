"""Phrases whose words keep company: contiguous words that are seldom apart, counted over a whole corpus."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stagelens.llm.staging import lookup, staged

# Phrases end at punctuation and line ends. One of these marks stands for all in a list of words.
MARKS = b".,;:!?\n\x0b\x0c\r"
_MARK = b"."
_TO_MARK = bytes.maketrans(MARKS, _MARK * len(MARKS))
# Bytes of text split at once, and words whose phrases are counted at once.
TEXT_BLOCK, WORD_BLOCK = 1 << 20, 1 << 18
# A hash table of the trie splits by its next word beyond so many phrases.
BURST = 1 << 17
# Phrases and words that a task holds before it hands the largest subtrees on.
MOST_PHRASES, MOST_WORDS = 250_000, 250_000
# Bits of the filter that tells which phrases are frequent; its size does not depend on the corpus.
FILTER_BITS = 1 << 26
_LOW = np.uint64((1 << 32) - 1)
# Hashes that a task gathers before it combines them, and bytes of text whose hashes one group adds up.
HASHES_AT_ONCE = 1 << 20
BYTES_PER_RANGE = 1 << 22
# Bytes of text whose sorted runs one group merges.
BYTES_PER_PARTITION = 1 << 24
SCORE_SCALE = 2_000_000


class PhraseTrie:
    """Counts of phrases, as arrays of word ids: a trie by first words, with hash tables for the rest.

    A subtree begins as one hash table.  When it grows beyond ``BURST``
    phrases, it bursts into one subtree for each next word.
    """

    def __init__(self, width: int) -> None:
        self.width = width
        self.counts: Counter[bytes] = Counter()
        self.below: dict[int, PhraseTrie] = {}

    def __len__(self) -> int:
        return len(self.counts) + sum(map(len, self.below.values()))

    def _split(self, grams: np.ndarray) -> Iterator[tuple[PhraseTrie, np.ndarray]]:
        """The subtree of each first word, with the places of its phrases in ``grams``."""
        order = np.argsort(grams[:, 0], kind="stable")
        words, starts = np.unique(grams[order, 0], return_index=True)
        for word, places in zip(words.tolist(), np.split(order, starts[1:]), strict=True):
            if word not in self.below:
                self.below[word] = PhraseTrie(self.width - 1)
            yield self.below[word], places

    def _keys(self, grams: np.ndarray) -> list[bytes]:
        return np.ascontiguousarray(grams).view(f"V{4 * self.width}").ravel().tolist()

    def add(self, grams: np.ndarray) -> None:
        """Count each row of ``grams``, an array of ``width`` word ids; shorter phrases end in zeros."""
        if self.below:
            for subtree, places in self._split(grams):
                subtree.add(grams[places, 1:])
            return
        self.counts.update(self._keys(grams))
        if len(self.counts) > BURST and self.width > 1:
            held, counts = self.rows()
            self.counts = Counter()
            for subtree, places in self._split(held):
                keys = subtree._keys(held[places, 1:])
                subtree.counts = Counter(dict(zip(keys, counts[places].tolist(), strict=True)))

    def rows(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases below, and how often each occurred."""
        if not self.below:
            grams = np.frombuffer(b"".join(self.counts), dtype=np.int32).reshape(-1, self.width)
            return grams, np.fromiter(self.counts.values(), dtype=np.int64, count=len(self.counts))
        found = [(word, *subtree.rows()) for word, subtree in self.below.items()]
        grams = [np.column_stack([np.full(len(own), word, dtype=np.int32), own]) for word, own, _ in found]
        return np.concatenate(grams), np.concatenate([counts for *_, counts in found])

    def spill(self, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out whole subtrees, largest first, until at most ``most`` phrases are left."""
        if not self.below:
            if len(self.counts) > most:
                yield self.rows()
                self.counts = Counter()
            return
        left = len(self)
        for word, subtree in sorted(self.below.items(), key=lambda item: -len(item[1])):
            if left <= most:
                break
            left -= len(subtree)
            grams, counts = subtree.rows()
            del self.below[word]
            yield np.column_stack([np.full(len(grams), word, dtype=np.int32), grams]), counts


def _chained(hashes: np.ndarray, word: np.ndarray | int) -> np.ndarray:
    """The hash of phrases, from that of all words but the last and the last word's."""
    mixed = (hashes ^ word) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(31))


def _reduced(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Hashes as their range and their lower half."""
    return ((hashes >> np.uint64(32)) % np.uint64(ranges)) << np.uint64(32) | (hashes & _LOW)


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    """The bits of the filter that reduced ``hashes`` set."""
    mixed = _chained(hashes, 0)
    return ((mixed >> np.uint64(shift)) & np.uint64(FILTER_BITS - 1) for shift in (3, 35))


def phrase_filter(hashes: DataFrame) -> np.ndarray:
    """A Bloom filter of the column ``hash``, as one array of fixed size."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for slots in _slots(batch.column(0).to_numpy().view(np.uint64)):
                bits = np.uint64(1) << (slots & np.uint64(63))
                yield pa.RecordBatch.from_pydict({"place": (slots >> np.uint64(6)).view(np.int64), "bits": bits.view(np.int64)})

    found = hashes.mapInArrow(words, "place long, bits long").groupBy("place").agg(F.bit_or("bits").alias("bits")).toArrow()
    held = np.zeros(FILTER_BITS // 64, dtype=np.uint64)
    held[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return held


def in_filter(known: np.ndarray, hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Which of ``hashes``, 0 being none, the filter ``known`` has."""
    held = hashes != 0
    for slots in _slots(_reduced(hashes, ranges)):
        held &= (known[slots >> np.uint64(6)] >> (slots & np.uint64(63))) & np.uint64(1) > 0
    return held


class _Words:
    """Words as numbers, in the order in which a task meets them; 0 stands for a mark."""

    def __init__(self) -> None:
        self.words, self.ids, self.hashes = [_MARK], {_MARK: 0}, np.zeros(1, dtype=np.uint64)

    def blocks(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The numbers of the words of ``texts``, split a block at a time to bound the memory they take."""
        data = "\n".join(texts).encode("utf-8", "surrogatepass").lower().translate(_TO_MARK).replace(b"\t", b" ")
        first = 0
        while first < len(data):
            end = data.find(b" ", first + TEXT_BLOCK)
            block = data[first : end if end >= 0 else len(data)]
            words = block.replace(_MARK, b" . ").split()
            new = list(set(words).difference(self.ids))
            self.ids.update(zip(new, range(len(self.words), len(self.words) + len(new)), strict=True))
            self.words += new
            own = np.fromiter(map(xxhash.xxh64_intdigest, new), dtype=np.uint64, count=len(new))
            self.hashes = np.append(self.hashes, own)
            yield np.fromiter(map(self.ids.__getitem__, words), dtype=np.int32, count=len(words))
            first += len(block) + 1

    def phrase_hashes(self, language: str, ids: np.ndarray, longest: int) -> Iterator[np.ndarray]:
        """For each length up to ``longest``, the hash of the words from each place of ``ids`` on, or 0 if a mark is among them."""
        hashes = np.full(len(ids), xxhash.xxh64_intdigest(language.encode()), dtype=np.uint64)
        whole = np.ones(len(ids), dtype=bool)
        for length in range(1, longest + 1):
            last = ids[length - 1 :]
            hashes = _chained(hashes[: len(last)], self.hashes[last])
            whole = whole[: len(last)] & (last > 0)
            yield np.where(whole, np.maximum(hashes, np.uint64(1)), np.uint64(0))


def _by_language(batch: pa.RecordBatch) -> dict[str, list[str]]:
    texts: dict[str, list[str]] = {}
    for language, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
        texts.setdefault(language, []).append(text)
    return texts


def frequent_hashes(texts: DataFrame, longest: int, least_count: int, ranges: int) -> DataFrame:
    """The hashes of all phrases of up to ``longest`` words that occur ``least_count`` times in ``texts`` (lang, text).

    Nearly all phrases of a corpus are rare, so their hashes travel packed.
    Each task sorts its hashes into ranges and sends those of a range as one
    array, which takes a little over four bytes for each.  One group adds up a
    range, so the number of ``ranges`` has to follow the size of the texts.
    Phrases whose hashes are equal count together, so a few rare ones may pass.
    """

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(_reduced(np.concatenate(held), ranges), return_counts=True)
        owners, starts = np.unique(keys >> np.uint64(32), return_index=True)
        arrays = [np.split(values.astype("<u4"), starts[1:]) for values in (keys & _LOW, np.minimum(counts, least_count))]
        columns = [pa.array([array.tobytes() for array in own], pa.binary()) for own in arrays]
        return pa.RecordBatch.from_arrays([pa.array(owners.astype(np.int64)), *columns], ["range", "hashes", "counts"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, size = _Words(), [], 0
        for batch in batches:
            for language, own in _by_language(batch).items():
                ids = np.concatenate([np.zeros(0, dtype=np.int32), *words.blocks(own)])
                for first in range(0, len(ids), WORD_BLOCK):
                    # Blocks overlap, so that each phrase lies whole in the block in which it begins.
                    for hashes in words.phrase_hashes(language, ids[first : first + WORD_BLOCK + longest - 1], longest):
                        begun = hashes[:WORD_BLOCK]
                        held.append(begun[begun != 0])
                        size += len(held[-1])
                    if size > HASHES_AT_ONCE:
                        yield packed(held)
                        held, size = [], 0
            if len(words.words) > MOST_WORDS:
                words = _Words()
        if size:
            yield packed(held)

    def added(key: tuple[pa.Scalar], parts: pa.Table) -> pa.Table:
        hashes, counts = (np.frombuffer(b"".join(parts[name].to_pylist()), dtype="<u4") for name in ("hashes", "counts"))
        order = np.argsort(hashes)
        values, starts = np.unique(hashes[order], return_index=True)
        frequent = np.add.reduceat(counts[order], starts, dtype=np.int64) >= least_count
        return pa.table({"hash": values[frequent].astype(np.int64) | (key[0].as_py() << 32)})

    parts = texts.select("lang", "text").mapInArrow(hashed, "range long, hashes binary, counts binary")
    return parts.groupBy("range").applyInArrow(added, "hash long")


class _Counting:
    """One task's tries of phrases, one for each language; ``frequent`` tells which hashes are counted."""

    def __init__(self, longest: int, partitions: int, frequent: Callable[[np.ndarray], np.ndarray]) -> None:
        self.longest, self.partitions, self.frequent = longest, partitions, frequent
        self.words = _Words()
        self.tries: dict[str, PhraseTrie] = {}
        self.totals: Counter[str] = Counter()

    def add(self, language: str, texts: list[str]) -> None:
        """Count the phrases of ``texts``, which are all in one language."""
        trie = self.tries.setdefault(language, PhraseTrie(self.longest))
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *self.words.blocks(texts)])
        self.totals[language] += int(np.count_nonzero(ids))
        # Blocks overlap, so that each phrase lies whole in the block in which it begins.
        for first in range(0, len(ids), WORD_BLOCK):
            block = ids[first : first + WORD_BLOCK + self.longest - 1]
            found = []
            for length, hashes in enumerate(self.words.phrase_hashes(language, block, self.longest), 1):
                places = np.flatnonzero(self.frequent(hashes[:WORD_BLOCK]))
                grams = np.zeros((len(places), self.longest), dtype=np.int32)
                for i in range(length):
                    grams[:, i] = block[places + i]
                found.append(grams)
            # Phrases of all lengths go down the trie together, so that its subtrees get longer arrays.
            if any(map(len, found)):
                trie.add(np.concatenate(found))

    def runs(self, language: str, subtrees: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """The phrases of some subtrees as sorted runs, one for each partition of prefixes."""
        grams, counts = (np.concatenate(own) for own in zip(*subtrees, strict=True))
        words = pa.array(self.words.words, pa.large_binary())
        spelled = [words.take(pa.array(ids, mask=ids == 0)) for ids in grams.T]
        phrases = pc.binary_join_element_wise(*spelled, pa.scalar(b" ", pa.large_binary()), null_handling="skip")
        rows = pa.table({"part": self.partitions_of(language, grams).astype(np.int64), "phrase": phrases, "n": counts})
        rows = rows.sort_by([("part", "ascending"), ("phrase", "ascending")])
        found, starts = np.unique(rows["part"].to_numpy(), return_index=True)
        lists = pa.ListArray.from_arrays(np.append(starts, len(rows)).astype(np.int32), rows["phrase"].combine_chunks())
        texts = pc.binary_join(lists, pa.scalar(b"\n", pa.large_binary())).to_pylist()
        packed = [pack_run(*own) for own in zip(texts, np.split(rows["n"].to_numpy(), starts[1:]), strict=True)]
        return pa.RecordBatch.from_pydict({"lang": pa.array([language] * len(found)), "part": found, "run": packed})

    def partitions_of(self, language: str, grams: np.ndarray) -> np.ndarray:
        """The partition of each phrase's prefix, which is all but its last word, or the only one."""
        hashes = np.full(len(grams), xxhash.xxh64_intdigest(language.encode()), dtype=np.uint64)
        for i in range(self.longest):
            inner = grams[:, i + 1] > 0 if i + 1 < self.longest else np.zeros(len(grams), dtype=bool)
            hashes = np.where(inner | (i == 0), _chained(hashes, self.words.hashes[grams[:, i]]), hashes)
        return (hashes >> np.uint64(32)) % np.uint64(self.partitions)

    def spill(self, most: int) -> Iterator[pa.RecordBatch]:
        """Hand on whole subtrees until each language has at most ``most`` phrases left."""
        for language, trie in self.tries.items():
            subtrees = list(trie.spill(most))
            if subtrees:
                yield self.runs(language, subtrees)

    def run_of_totals(self) -> pa.RecordBatch:
        """The number of words of each language, under the empty phrase."""
        packed = [pack_run(b"", np.array([count])) for count in self.totals.values()]
        first = np.zeros(len(packed), dtype=np.int64)
        return pa.RecordBatch.from_pydict({"lang": pa.array(self.totals, pa.string()), "part": first, "run": pa.array(packed, pa.binary())})


def pack_run(phrases: bytes, counts: np.ndarray) -> bytes:
    """Sorted phrases, a line each, with their counts, compressed; neighbours share most of their words, so few bytes are left."""
    return zstandard.compress(len(counts).to_bytes(8, "little") + counts.astype("<i8").tobytes() + phrases)


def unpack_run(run: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The counts and phrases of a packed run."""
    data = zstandard.decompress(run)
    ends = 8 + 8 * int.from_bytes(data[:8], "little")
    return np.frombuffer(data[8:ends], dtype="<i8"), data[ends:].split(b"\n")


def frequent_phrases(texts: DataFrame, least_count: int, longest: int) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least_count`` times in ``texts`` (lang, text): lang, phrase, n.

    The empty phrase holds the number of all words of a language.  Hashes tell
    first which phrases can be frequent, and a filter of fixed size carries
    that to all tasks; in a huge corpus it lets more through, but never misses
    any.  What passes is counted exactly: each task counts in tries of bounded
    size and hands on sorted runs, which are merged for each partition of
    prefixes.  A phrase's prefix is all but its last word, so that no prefix
    is large, and the number of partitions follows the size of the texts.
    """
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges, partitions = 1 + size // BYTES_PER_RANGE, 1 + size // BYTES_PER_PARTITION
    known = texts.sparkSession.sparkContext.broadcast(phrase_filter(frequent_hashes(texts, longest, least_count, ranges)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counting = _Counting(longest, partitions, lambda hashes: in_filter(known.value, hashes, ranges))
        for batch in batches:
            for language, own in _by_language(batch).items():
                counting.add(language, own)
            if len(counting.words.words) > MOST_WORDS:
                yield from counting.spill(0)
                counting.words = _Words()
            elif sum(map(len, counting.tries.values())) > MOST_PHRASES:
                yield from counting.spill(MOST_PHRASES // (2 * len(counting.tries)))
        yield from counting.spill(0)
        yield counting.run_of_totals()

    def merge(key: tuple[pa.Scalar, ...], runs: pa.Table) -> pa.Table:
        merged: Counter[bytes] = Counter()
        for run in runs["run"]:
            counts, phrases = unpack_run(run.as_py())
            for phrase, n in zip(phrases, counts.tolist(), strict=True):
                merged[phrase] += n
        kept = {phrase: n for phrase, n in merged.items() if n >= least_count or not phrase}
        spelled = pa.array(list(kept), pa.binary()).cast(pa.string())
        return pa.table({"lang": pa.array([key[0].as_py()] * len(kept), pa.string()), "phrase": spelled, "n": pa.array(list(kept.values()), pa.int64())})

    runs = texts.select("lang", "text").mapInArrow(count, "lang string, part long, run binary")
    return staged(runs.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, n long"), "phrases")


def _key(phrase: str) -> Column:
    """One column for language and phrase; phrases hold no tab."""
    return F.concat("lang", F.lit("\t"), phrase)


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least_count: int = 30,
    longest: int = 4,
    covered_percent: int = 80,
    most_per_language: int = 2000,
) -> DataFrame:
    """The phrases of each language that hold together best: lang, rank, phrase, a, l, r, n and score.

    Texts are cut at punctuation and line ends, and words at spaces and tabs;
    A-Z count as a-z.  A phrase of 2 to ``longest`` words that occurs ``a``
    times, at least ``least_count``, is cut in two where it is weakest: where
    ``score`` = 2,000,000 a / (l + r), rounded down, is lowest, for ``l`` and
    ``r`` occurrences of the two parts; the earliest such cut counts.  A phrase
    is left out if a longer one that contains it occurs ``covered_percent`` as
    often.  ``n`` is the number of words in the language.

    Null texts count as empty, and null languages are ``und``.  Repeated rows
    count each time.  Ties in rank go to the more frequent phrase, then to the
    first in byte order.  Other columns are ignored, and no rows give no rows.
    """
    texts = docs.select(
        F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.coalesce(F.col(text_column), F.lit("")).alias("text")
    )
    frequent = frequent_phrases(texts, least_count, longest)
    counts = frequent.where("phrase != ''").withColumn("words", F.split("phrase", " "))
    phrases = counts.where(F.size("words") > 1)

    # The parts of a longer phrase that it covers; its own whole is not among them.
    size = F.size("words")
    spans = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.array_join(F.slice("words", at, n), " ")),
        )
    )
    covers = (
        phrases.where(size > 2)
        .select("lang", F.explode(spans).alias("phrase"), "n")
        .groupBy("lang", "phrase")
        .agg(F.max("n").alias("longer"))
    )
    wide = "decimal(38,0)"
    covered = F.col("longer").cast(wide) * 100 >= F.col("n").cast(wide) * covered_percent
    kept = phrases.join(covers, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    first, rest = F.slice("words", F.lit(1), F.col("k")), F.slice("words", F.col("k") + 1, size)
    cuts = staged(
        cuts.select("lang", "phrase", "a", "k", F.array_join(first, " ").alias("first"), F.array_join(rest, " ").alias("rest")), "cuts"
    )
    total = cuts.count()
    for part, count in (("first", "l"), ("rest", "r")):
        used = cuts.groupBy(_key(part).alias("key")).agg(F.count("*").alias("held"))
        table = counts.select(_key("phrase").alias("key"), F.col("n").alias(count)).join(used, "key")
        cuts = lookup(cuts.withColumn("key", _key(part)), table, "key", "held", total).drop("key", "held")
    score = F.expr(f"cast({SCORE_SCALE} as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(weakest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most_per_language)
    sizes = frequent.where("phrase = ''").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
