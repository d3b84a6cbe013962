"""Character n-grams of many texts at once, as arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

# Characters held in arrays at once. Longer texts are read in parts, so that memory stays bounded.
BLOCK = 1 << 19

_SPACE = 32
# ASCII codes with everything but letters turned into a space.
_LETTERS = np.array([c if chr(c).isalpha() else _SPACE for c in range(128)], dtype=np.uint32)


@dataclass(frozen=True)
class _Piece:
    """A part of the text ``owner``, with the characters before it, and whether the text ends with it."""

    owner: int
    text: str
    before: str
    ends: bool


def _pieces(texts: Sequence[str | None], n: int) -> Iterator[_Piece]:
    for owner, text in enumerate(texts):
        lowered = (text or "").lower()
        for first in range(0, max(1, len(lowered)), BLOCK):
            before = lowered[max(0, first - n + 1) : first].rjust(n - 1)
            yield _Piece(owner, lowered[first : first + BLOCK], before, first + BLOCK >= len(lowered))


def _joined(pieces: list[_Piece], n: int, letters_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Only the first piece can continue a text, and only the last one can be continued.
    edge = " " * (n - 1)
    flat = pieces[0].before + edge.join(piece.text for piece in pieces) + edge * pieces[-1].ends
    codes = np.frombuffer(flat.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if letters_only:
        codes = np.where(codes < 128, _LETTERS[np.minimum(codes, 127)], codes)
    sizes = np.array([len(piece.text) + n - 1 for piece in pieces])
    return codes, np.cumsum(sizes) - sizes, np.array([piece.owner for piece in pieces])


def blocks(
    texts: Sequence[str | None], n: int, letters_only: bool = True
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (codes, starts, owners) for runs of lower-cased texts, about ``BLOCK`` characters each.

    Texts lie side by side in ``codes``, with ``n - 1`` spaces around each, so
    no n-gram spans two texts.  The n-grams that begin from ``starts[i]`` to
    the next start belong to text ``owners[i]``.  A text longer than ``BLOCK``
    goes on in the next run, which repeats its last ``n - 1`` characters, so
    each n-gram comes exactly once.
    """
    held: list[_Piece] = []
    size = 0
    for piece in _pieces(texts, n):
        if held and (size + len(piece.text) > BLOCK or not held[-1].ends):
            yield _joined(held, n, letters_only)
            held, size = [], 0
        held.append(piece)
        size += len(piece.text)
    if held:
        yield _joined(held, n, letters_only)


def gram_hashes(codes: np.ndarray, n: int) -> np.ndarray:
    """A 64-bit hash of each n-gram of ``codes``."""
    count = len(codes) - n + 1
    hashes = np.zeros(count, dtype=np.uint64)
    for i in range(n):
        hashes *= np.uint64(0x100000001B3)
        hashes ^= codes[i : i + count]
    hashes *= np.uint64(0x9E3779B97F4A7C15)
    hashes ^= hashes >> np.uint64(29)
    return hashes
