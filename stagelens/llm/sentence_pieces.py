"""SentencePiece encoding and decoding of whole texts, by vectorised merge rounds."""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# What follows a space: more spaces, then a word. No vocabulary piece reaches across a word's end.
UNIT = re.compile(" ( *[^ ]*)")
CHARACTERS_AT_ONCE = 1 << 19
WORDS_KEPT = 150_000
NO_PAIR = np.iinfo(np.int64).max


def _one_mark_per_byte(error: UnicodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


codecs.register_error("one-mark-per-byte", _one_mark_per_byte)


def _units(text: str) -> list[str]:
    """The words of ``text``, each after one space that is left out, and with any further ones before it."""
    spaced = " " + text.replace(SPACE, " ")
    return UNIT.findall(spaced) if "  " in spaced else spaced[1:].split(" ")


class _Words(dict):
    """Numbers words in the order in which they are first asked for."""

    def __missing__(self, word: str | None) -> int:
        self[word] = number = len(self)
        return number


class PieceVocabulary:
    """A byte-pair vocabulary with byte fallback, read from a SentencePiece model file's bytes."""

    def __init__(self, model: bytes) -> None:
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.end = processor.eos_id()
        self.unknown = processor.unk_id()
        self.pieces = [processor.id_to_piece(i) for i in range(self.size)]
        self.silent = np.array([processor.is_control(i) for i in range(self.size)])
        self.marked = np.array([piece.startswith(SPACE) for piece in self.pieces])
        byte_ids = [i for i in range(self.size) if processor.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError("the vocabulary must have a piece for every byte")
        self.bytes = np.array(byte_ids)
        special = {*byte_ids, self.unknown, *(i for i in range(self.size) if self.silent[i])}
        self.ids = {piece: i for i, piece in enumerate(self.pieces) if i not in special}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the vocabulary has pieces that reach across words")
        self._read_pairs([processor.get_score(i) for i in range(self.size)])
        self.forget()

    def _read_pairs(self, scores: list[float]) -> None:
        """Tables of all pairs of pieces that merge, with the rank of each merge."""
        rank = np.empty(self.size, dtype=np.int64)
        rank[np.argsort(-np.array(scores), kind="stable")] = np.arange(self.size)
        pairs = [
            (self.ids[piece[:cut]] * self.size + self.ids[piece[cut:]], i)
            for piece, i in self.ids.items()
            for cut in range(1, len(piece))
            if piece[:cut] in self.ids and piece[cut:] in self.ids
        ]
        keys, merged = np.array(sorted(pairs), dtype=np.int64).reshape(-1, 2).T
        self.pair_keys, self.pair_ranks, self.by_rank = np.append(keys, -1), rank[merged], np.argsort(rank)
        self.pair_ranks = np.append(self.pair_ranks, NO_PAIR)
        self.pair_keys[-1] = NO_PAIR
        # A piece is hasty if it can take part in a merge that comes before the one that makes it.
        # Then only one such piece is made at a time, as the new merge may change what follows.
        hasty = np.zeros(self.size, dtype=bool)
        for part in (keys // self.size, keys % self.size):
            hasty[part[rank[merged] < rank[part]]] = True
        self.hasty_rank = np.append(hasty[self.by_rank], False)
        self.characters = np.full(0x110000, -1, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i

    def forget(self) -> None:
        """Start the memory of encoded words anew, with the end mark as its first entry."""
        self._words = _Words({None: 0})
        self._ids = np.array([self.end], dtype=np.int32)
        self._bounds = np.array([0, 1])

    def _ranks(self, symbols: np.ndarray, owners: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rank of the merge of the symbol at each of ``places`` with the next one of its word."""
        after = np.minimum(places + 1, len(symbols) - 1)
        first, second = symbols[places], symbols[after]
        keys = np.where((first < self.size) & (second < self.size), first * self.size + second, -1)
        found = np.searchsorted(self.pair_keys, keys)
        merges = (self.pair_keys[found] == keys) & (owners[places] == owners[after]) & (after > places)
        return np.where(merges, self.pair_ranks[found], NO_PAIR)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of ``words`` as flat ids and the number of ids of each word.

        All symbols of all words lie in one array.  A round finds the best
        merge of each word and applies it to all words at once, from left to
        right where it overlaps itself.  Words without a pair that merges are
        taken out, until none is left.
        """
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        symbols = self.characters[codes]
        symbols = np.where(symbols < 0, self.size + codes.astype(np.int64), symbols)
        owners = np.repeat(np.arange(len(words)), [len(word) for word in words])
        ranks = self._ranks(symbols, owners, np.arange(len(symbols)))
        done = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owners, prepend=-1))
            sizes = np.diff(np.append(starts, len(owners)))
            best = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            finished = best == NO_PAIR
            done.append((owners[finished], symbols[finished]))
            hits = np.flatnonzero((ranks == best) & ~finished)
            if not len(hits):
                break
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            place = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            first = np.diff(owners[hits], prepend=-1) != 0
            hits = hits[np.where(self.hasty_rank[best[hits]], first, place % 2 == 0)]
            symbols[hits] = self.by_rank[best[hits]]
            left = ~finished
            left[hits + 1] = False
            merged = (np.cumsum(left) - 1)[hits]
            symbols, owners, ranks = symbols[left], owners[left], ranks[left]
            for changed in (merged, np.maximum(merged - 1, 0)):
                ranks[changed] = self._ranks(symbols, owners, changed)
        owners = np.concatenate([np.zeros(0, dtype=np.int64), *(o for o, _ in done)])
        symbols = np.concatenate([np.zeros(0, dtype=np.int64), *(s for _, s in done)])
        order = np.argsort(owners, kind="stable")
        return self._with_bytes(symbols[order], owners[order], len(words))

    def _with_bytes(self, symbols: np.ndarray, owners: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that the vocabulary lacks by the pieces of their UTF-8 bytes."""
        lacking = np.flatnonzero(symbols >= self.size)
        spelled = [chr(c).encode("utf-8", "replace") for c in symbols[lacking] - self.size]
        widths = np.ones(len(symbols), dtype=np.int64)
        widths[lacking] = [len(s) for s in spelled]
        ids = np.repeat(symbols, widths)
        ids[ids >= self.size] = self.bytes[np.frombuffer(b"".join(spelled), dtype=np.uint8)]
        return ids.astype(np.int32), np.bincount(np.repeat(owners, widths), minlength=words)

    def _encode_some(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self._words) > WORDS_KEPT:
            self.forget()
        units = [[*(_units(text) if text else ()), None] for text in texts]
        counts = [len(own) for own in units]
        known = len(self._words)
        words = np.fromiter(map(self._words.__getitem__, chain.from_iterable(units)), np.int64, sum(counts))
        if new := [SPACE + word.replace(" ", SPACE) for word in islice(self._words, known, None)]:
            ids, sizes = self.merge(new)
            self._bounds = np.concatenate([self._bounds, self._bounds[-1] + np.cumsum(sizes)])
            self._ids = np.concatenate([self._ids, ids])
        sizes = self._bounds[words + 1] - self._bounds[words]
        ends = np.cumsum(sizes)
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._bounds[words] - ends + sizes, sizes)]
        return ids, np.diff(ends[np.cumsum(counts) - 1], prepend=0)

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """The ids of each text, closed by the end mark; null counts as empty."""
        held: list[str] = []
        parts = []
        size = 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > CHARACTERS_AT_ONCE:
                parts.append(self._encode_some(held))
                held, size = [], 0
        if held:
            parts.append(self._encode_some(held))
        ids = np.concatenate([np.zeros(0, dtype=np.int32), *(i for i, _ in parts)])
        bounds = np.cumsum(np.concatenate([np.zeros(1, dtype=np.int64), *(s for _, s in parts)]))
        return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))

    @cached_property
    def surfaces(self) -> pa.Array:
        """What each id stands for in a decoded text, as UTF-8 bytes."""
        shown = [b"" if quiet else piece.replace(SPACE, " ").encode() for piece, quiet in zip(self.pieces, self.silent, strict=True)]
        for byte, i in enumerate(self.bytes):
            shown[i] = bytes([byte])
        shown[self.unknown] = " ⁇ ".encode()
        return pa.array(shown, pa.binary())

    def _after_mark(self, ids: pa.ListArray) -> np.ndarray:
        """Whether the first id that shows in the text of each list starts with a space mark."""
        values = np.append(ids.values.to_numpy(), self.unknown)
        first, ends = ids.offsets.to_numpy()[:-1].copy(), ids.offsets.to_numpy()[1:]
        while (hidden := (first < ends) & self.silent[values[first]]).any():
            first[hidden] += 1
        return (first < ends) & self.marked[values[first]]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, without the space that encoding puts in front."""
        shown = pa.ListArray.from_arrays(ids.offsets, self.surfaces.take(ids.values), mask=ids.is_null())
        texts = [
            None if text is None else text[int(marked) :].decode("utf-8", "one-mark-per-byte")
            for text, marked in zip(pc.binary_join(shown, b"").to_pylist(), self._after_mark(ids), strict=True)
        ]
        return pa.array(texts, pa.string())


@lru_cache(maxsize=2)
def _vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


def encode(text: Column, model: Broadcast[bytes]) -> Column:
    """The ids of ``text`` under the broadcast model file, with an end id; null counts as empty."""

    @F.arrow_udf("array<int>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(model.value)
        for texts in batches:
            yield vocabulary.encode(texts.to_pylist())
        vocabulary.forget()

    return encoded(text)


def decode(ids: Column, model: Broadcast[bytes]) -> Column:
    """The text that a list of ids stands for; null stays null."""

    @F.arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(model.value)
        for lists in batches:
            yield vocabulary.decode(lists)

    return decoded(ids)
