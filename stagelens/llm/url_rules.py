"""Allow or block web addresses by wildcard rules, all of which are matched at the same time."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
# Files that hold no prose, by the end of their path.
OTHER_FILES = ("css", "exe", "gif", "gz", "ico", "iso", "jpeg", "jpg", "js", "mp3", "mp4", "png", "svg", "webp", "zip")

_WORD = 64


@dataclass(frozen=True)
class HostRule:
    """A verdict on a host, all its subdomains, and the paths there that begin with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}{self.path}**"


def _states(glob: str) -> tuple[list[str], list[str]]:
    """The characters that lead from state to state, and what may follow each state at will: "", "*" or "**"."""
    steps, loops = [], [""]
    for character in glob:
        if character == "*":
            loops[-1] = loops[-1][:1] + "*"
        else:
            steps.append(character)
            loops.append("")
    return steps, loops


@dataclass(frozen=True)
class GlobAutomaton:
    """Shift-And masks of many wildcard patterns, side by side in as many 64-bit words as they need.

    Every state of every pattern is a bit.  Reading a character moves all
    states one bit up where ``enter`` has that character, and keeps them where
    ``stay`` has it because a wildcard follows.
    """

    alphabet: np.ndarray
    enter: np.ndarray
    stay: np.ndarray
    begin: np.ndarray
    accept: np.ndarray
    pattern_at: np.ndarray

    @classmethod
    def build(cls, globs: Sequence[str]) -> GlobAutomaton:
        """Pack ``globs``: ``?`` is a character and ``*`` a run of characters, both without "/"; ``**`` is any run."""
        alphabet = sorted({ord(c) for c in "".join(globs) if c not in "*?"} | {ord("/")})
        symbols = {chr(code): place for place, code in enumerate(alphabet)}
        states = [_states(glob) for glob in globs]
        words = max(1, -(-sum(len(loops) for _, loops in states) // _WORD))
        # The last symbol stands for all characters that no pattern names.
        enter, stay = (np.zeros((len(alphabet) + 1, words), dtype=np.uint64) for _ in range(2))
        begin, accept = np.zeros(words, dtype=np.uint64), np.zeros(words, dtype=np.uint64)
        pattern_at = np.full(words * _WORD, -1)
        not_slash = np.arange(len(alphabet) + 1) != symbols["/"]
        first = 0
        for pattern, (steps, loops) in enumerate(states):
            for place, loop in enumerate(loops):
                word, bit = divmod(first + place, _WORD)
                mask = np.uint64(1 << bit)
                if loop:
                    stay[not_slash | (loop == "**"), word] |= mask
                if place == 0:
                    begin[word] |= mask
                elif steps[place - 1] == "?":
                    enter[not_slash, word] |= mask
                else:
                    enter[symbols[steps[place - 1]], word] |= mask
            accept[word] |= mask
            pattern_at[first + place] = pattern
            first += len(loops)
        return cls(np.array(alphabet, dtype=np.uint32), enter, stay, begin, accept, pattern_at)

    def _symbols(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        places = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        return np.where(self.alphabet[places] == codes, places, len(self.alphabet))

    def first_match(self, texts: Sequence[str]) -> np.ndarray:
        """The place of the first pattern that matches each whole text, or -1."""
        order = np.argsort([-len(text) for text in texts], kind="stable")
        sizes = np.array([len(texts[i]) for i in order], dtype=np.int64)
        symbols = self._symbols("".join(texts[i] for i in order))
        starts = np.cumsum(sizes) - sizes
        active = np.repeat(self.begin[:, None], len(texts), axis=1)
        # Texts are in order of length, so those that still have a character come first.
        left = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
        for place, count in enumerate(left.tolist()):
            read = symbols[starts[:count] + place]
            now = active[:, :count]
            moved = now << np.uint64(1)
            moved[1:] |= now[:-1] >> np.uint64(_WORD - 1)
            active[:, :count] = (moved & self.enter[read].T) | (now & self.stay[read].T)
        hits = active & self.accept[:, None]
        word = (hits != 0).argmax(axis=0)
        lowest = hits[word, np.arange(len(texts))]
        lowest &= ~lowest + np.uint64(1)
        bit = np.frexp(lowest.astype(np.float64))[1] - 1
        found = np.empty(len(texts), dtype=np.int64)
        found[order] = np.where(lowest == 0, -1, self.pattern_at[word * _WORD + np.maximum(bit, 0)])
        return found


def first_match(text: Column, automaton: Broadcast[GlobAutomaton]) -> Column:
    """The place of the first pattern that matches the whole of ``text``; null if none does."""

    @F.arrow_udf("int")
    def match(texts: pa.Array) -> pa.Array:
        found = automaton.value.first_match([t or "" for t in texts.to_pylist()])
        return pa.array(found, pa.int32(), mask=found < 0)

    return match(text)


def host_of(url: Column) -> Column:
    """What stands between the first "://" and the path, with A-Z in lower case; empty if there is no "://"."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment; empty if there is no "://"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge(
    spark: SparkSession,
    host: Column,
    path: Column,
    rules: Sequence[HostRule],
    blocked_globs: Sequence[str] = tuple(f"**.{ending}" for ending in OTHER_FILES),
) -> Column:
    """The verdict on an address, as a struct of ``rule`` and ``verdict``.

    Of the ``rules`` that fit, the longest decides; of equally long ones, the
    first.  Where none fits, ``rule`` is null, and the address is blocked if
    one of ``blocked_globs`` matches it, or else allowed.  Globs are matched
    against a dot, the host and the path, letter by letter.  Null hosts and
    paths count as empty.  Rules are sent to every task, so they should be a
    list that people keep and not a table.
    """
    by_length = sorted(rules, key=lambda rule: -len(rule.name))
    for rule in by_length:
        if set("*?") & set(rule.name):
            raise ValueError(f"a host rule has no wildcards: {rule.name}")
    automaton = GlobAutomaton.build([*(rule.glob for rule in by_length), *blocked_globs])
    names = [*(rule.name for rule in by_length), *(None for _ in blocked_globs)]
    verdicts = [*(rule.verdict for rule in by_length), *(BLOCK for _ in blocked_globs)]
    outcomes = F.array(
        *(F.struct(F.lit(n).cast("string").alias("rule"), F.lit(v).alias("verdict")) for n, v in zip(names, verdicts, strict=True)),
        F.struct(F.lit(None).cast("string").alias("rule"), F.lit(ALLOW).alias("verdict")),
    )
    address = F.concat(F.lit("."), F.coalesce(host, F.lit("")), F.coalesce(path, F.lit("")))
    place = first_match(address, spark.sparkContext.broadcast(automaton))
    return F.get(outcomes, F.coalesce(place, F.lit(len(names))))
