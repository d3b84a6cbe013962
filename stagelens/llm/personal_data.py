"""Personal data in texts: certain patterns, and doubtful spans judged by weak supervision."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)
ABSTAIN = -1

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]+\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# The look-behind only saves attempts that fail: an address can't begin within a number.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
# The longest local part that mail servers accept is far shorter.
LOCAL_STEP = 256

# Spans that may be personal data although no pattern above is certain of them.
DOUBTFUL = re.compile(
    r"(?P<address>(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?: ?[(\[](?:at|AT)[)\]] ?| at )[A-Za-z0-9-]+"
    r"(?:(?: ?[(\[](?:dot|DOT)[)\]] ?| dot |\.)[A-Za-z0-9-]+)+)|(?P<number>\(?[0-9][0-9().\x20/-]{5,30}[0-9])"
)
CONTEXT = 32


class Span(NamedTuple):
    """A place in a text, in code points, that holds personal data."""

    kind: str
    start: int
    end: int
    certain: bool


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses: what stands before each @ and may be a local part, if a domain follows."""
    after, at = 0, text.find("@")
    while at >= 0:
        first = at
        while first > after and (found := LOCAL_PART.search(text[max(after, first - LOCAL_STEP) : first])):
            size = found.end() - found.start()
            first -= size
            if size < LOCAL_STEP:
                break
        domain = DOMAIN.match(text, at + 1) if first < at else None
        if domain:
            yield first, domain.end()
            after = domain.end()
        at = text.find("@", max(at + 1, after))


def _without_zeros(address: str) -> list[str]:
    return [part.lstrip("0") for part in address.split(".")]


def certain_spans(text: str) -> list[Span]:
    """Spans that match a kind's pattern and pass its check, by kind and place."""
    found = [Span("email", start, end, True) for start, end in _emails(text)]
    if not DIGIT.search(text):
        return found
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in _without_zeros(match[0])):
            found.append(Span("ip", match.start(), match.end(), True))
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(Span("card", match.start(), match.end(), True))
    for match in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match[0])) <= 15:
            found.append(Span("phone", match.start(), match.end(), True))
    return found


def _word_labeler(kind: int, words: str) -> Callable[[str, str], int]:
    named = re.compile(rf"\b(?:{words})\b", re.IGNORECASE)
    return lambda span, before: kind if named.search(before) else ABSTAIN


def _shape_labeler(kind: int, shape: str) -> Callable[[str, str], int]:
    shaped = re.compile(shape)
    return lambda span, before: kind if shaped.fullmatch(span) else ABSTAIN


def _checksum(span: str, before: str) -> int:
    digits = re.sub("[^0-9]", "", span)
    return NONE if 13 <= len(digits) <= 19 and not luhn(digits) else ABSTAIN


# Each labeler sees a span and the text before it, and names a kind, "none" or nothing.
LABELERS: tuple[Callable[[str, str], int], ...] = (
    # Shapes
    _shape_labeler(0, r"\S+ ?(?:[(\[]at[)\]]| at ) ?\S+(?: ?[(\[]dot[)\]] ?| dot ).*"),
    _shape_labeler(3, r"\(?0?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}"),
    _shape_labeler(NONE, r"[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{1,4}"),
    _shape_labeler(NONE, r"[0-9]+|[0-9]{1,3}(?:[ .][0-9]{3})+|[0-9]+\.[0-9]+"),
    _checksum,
    # Lists of known values: endings of domains, issuers of cards, dialling prefixes
    _shape_labeler(0, r".*(?:\.|dot[)\]]? ?)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu|at|ch|it|nl)"),
    _shape_labeler(2, r"(?:4[0-9]|5[1-5]|3[47]|60|65)[0-9]{2}[ -][0-9]{4,6}[ -][0-9]{4,5}(?:[ -][0-9]{1,4})?"),
    _shape_labeler(3, r"\(?(?:00[1-9]|01[1-9]|0[2-9]|1[ .-]?\(?[2-9]|[2-9][0-9]{2}\)).*"),
    # Words before the span
    _word_labeler(0, "e-?mail|mail|contact|write to|correo|courriel"),
    _word_labeler(1, "ip|host|server|adresse ip"),
    _word_labeler(2, "card|visa|mastercard|amex|karte|carte|tarjeta"),
    _word_labeler(3, "phone|tel|telephone|call|mobile|fax|telefon|téléphone|teléfono"),
    _word_labeler(NONE, "isbn|version|order|invoice|page|price|total|token|id|no"),
)


def doubtful_spans(text: str, certain: list[Span]) -> list[tuple[int, int, tuple[int, ...]]]:
    """Doubtful spans that touch no certain one, with the vote of every labeler."""
    if not DIGIT.search(text) and " at " not in text and "at)" not in text.lower() and "at]" not in text.lower():
        return []
    taken = sorted((span.start, span.end) for span in certain)
    found, place = [], 0
    for match in DOUBTFUL.finditer(text):
        start, end = match.span()
        while place < len(taken) and taken[place][1] <= start:
            place += 1
        if place == len(taken) or taken[place][0] >= end:
            before = text[max(0, start - CONTEXT) : start]
            found.append((start, end, tuple(label(match[0], before) for label in LABELERS)))
    return found


@dataclass(frozen=True)
class SpanModel:
    """A softmax classifier over the labelers' votes."""

    weights: np.ndarray

    def chances(self, votes: np.ndarray) -> np.ndarray:
        """Per row of votes, the chance of each kind and of none."""
        logits = inputs(votes) @ self.weights
        powers = np.exp(logits - logits.max(axis=1, keepdims=True))
        return powers / powers.sum(axis=1, keepdims=True)


def inputs(votes: np.ndarray) -> np.ndarray:
    """One input for each labeler and answer, and a constant."""
    flags = votes[:, :, None] == np.arange(NONE + 1)
    return np.column_stack([flags.reshape(len(votes), -1), np.ones(len(votes))]).astype(float)


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation: the chance of each kind per vote pattern, and each labeler's reliability.

    A reliable labeler's vote is right with its estimated chance and falls on
    any other answer alike when it is wrong.  Labelers start as mostly right.
    """
    reliability = np.full(votes.shape[1], 0.8)
    prior = np.full(NONE + 1, 1 / (NONE + 1))
    cast = votes != ABSTAIN
    agrees = votes[:, :, None] == np.arange(NONE + 1)
    for _ in range(rounds):
        likely = np.where(agrees, np.log(reliability)[:, None], np.log((1 - reliability) / NONE)[:, None])
        logs = (likely * cast[:, :, None]).sum(axis=1) + np.log(prior)
        chances = np.exp(logs - logs.max(axis=1, keepdims=True))
        chances /= chances.sum(axis=1, keepdims=True)
        weighted = chances * counts[:, None]
        right = (agrees * weighted[:, None, :]).sum(axis=(0, 2))
        reliability = np.clip((right + 4) / ((cast * counts[:, None]).sum(axis=0) + 5), 0.05, 0.99)
        prior = (weighted.sum(axis=0) + 1) / (weighted.sum() + NONE + 1)
    return chances, reliability


def train_classifier(votes: np.ndarray, chances: np.ndarray, counts: np.ndarray, rounds: int = 500) -> SpanModel:
    """Fit the span classifier to the estimated labels by gradient steps."""
    design, model = inputs(votes), SpanModel(np.zeros((votes.shape[1] * (NONE + 1) + 1, NONE + 1)))
    share = (counts / counts.sum())[:, None]
    for _ in range(rounds):
        slope = design.T @ (share * (chances - model.chances(votes))) - 1e-4 * model.weights
        model = SpanModel(model.weights + 2.0 * slope)
    return model


def _read_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text or "" for text in batch.column(0).to_pylist())
        votes = [list(own) for text in texts for _, _, own in doubtful_spans(text, certain_spans(text))]
        yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32()))], ["votes"])


def learn_spans(docs: DataFrame, text_column: str = "text", patterns: int = 10_000) -> SpanModel:
    """Learn from all texts, without labels, which doubtful spans are personal data.

    Regular expressions, lists of known values and words before a span vote
    on each doubtful span.  The votes' patterns are counted over the whole
    corpus.  From the ``patterns`` most frequent ones, expectation-
    maximisation estimates how far each labeler can be trusted and what each
    pattern stands for, and a classifier is fitted to these estimates.
    """
    counted = docs.select(text_column).mapInArrow(_read_votes, "votes array<int>").groupBy("votes").count()
    rows = counted.orderBy(F.desc("count"), "votes").limit(patterns).collect()
    if not rows:
        return SpanModel(np.zeros((len(LABELERS) * (NONE + 1) + 1, NONE + 1)))
    votes, counts = np.array([r.votes for r in rows]), np.array([r["count"] for r in rows], dtype=float)
    return train_classifier(votes, estimate_labels(votes, counts)[0], counts)


def find_spans(text: str, model: SpanModel, least_chance: float) -> list[Span]:
    """All spans of personal data in a text, by kind and place."""
    found = certain_spans(text)
    if doubtful := doubtful_spans(text, found):
        chances = model.chances(np.array([votes for _, _, votes in doubtful]))[:, :NONE]
        for (start, end, _), own in zip(doubtful, chances, strict=True):
            if own.max() >= least_chance:
                found.append(Span(KINDS[own.argmax()], start, end, False))
    return sorted(found, key=lambda span: (KINDS.index(span.kind), span.start))


def spans_of(text: Column, model: Broadcast[SpanModel], least_chance: float = 0.8) -> Column:
    """The spans of personal data in ``text``: kind, start, end (code points) and certain.

    Certain spans match a pattern and pass its check; the others are doubtful
    spans that the model gives ``least_chance`` or more.  Null counts as empty.
    """

    @F.arrow_udf("array<struct<kind:string,start:long,end:long,certain:boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("certain", pa.bool_())]))
        found = (find_spans(value.as_py() or "", model.value, least_chance) for value in texts)
        return pa.array([[span._asdict() for span in own] for own in found], kind)

    return find(text)
