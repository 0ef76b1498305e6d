"""Whole columns of text as arrays of word hashes, without a Python loop over words.

The texts of a batch are laid end to end as bytes. A polynomial hash over running
sums gives the hash of any byte range by one subtraction and one product, so every
word, whatever its length, costs the same few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
PIECE_BYTES = 500_000


def pieces(batches: Iterator[pa.RecordBatch], size: int = PIECE_BYTES) -> Iterator[tuple[list, list[bytes]]]:
    """Ids (first column) and UTF-8 texts (second; null as empty) in pieces of about
    ``size`` bytes, so that memory does not depend on how long texts are."""
    ids, texts, total = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1).cast(pa.binary()), strict=True):
            text = text.as_py() or b""
            ids.append(key.as_py())
            texts.append(text)
            total += len(text)
            if total >= size:
                yield ids, texts
                ids, texts, total = [], [], 0
    if ids:
        yield ids, texts


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """``BASE`` to the power of 0, 1, ... and of 0, -1, ... modulo 2**64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    with np.errstate(over="ignore"):
        return tuple(np.cumprod(np.concatenate([[np.uint64(1)], np.full(length, b, np.uint64)]), dtype=np.uint64)
                     for b in (BASE, inverse))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    with np.errstate(over="ignore"):
        h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return h ^ (h >> np.uint64(31))


class RangeHash:
    """64-bit hashes of byte ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        powers, self.inverse = _powers(1 << int(len(data) + 1).bit_length())
        with np.errstate(over="ignore"):
            self.sums = np.zeros(len(data) + 1, np.uint64)
            np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


@dataclass
class Words:
    """Words of several texts: byte ranges in ``data`` and words per text."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word is from."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(texts: list[bytes]) -> Words:
    """Runs of bytes other than space, tab and the line breaks 0x0A to 0x0D."""
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = SPACE[data]
    edge = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edge[::2], edge[1::2]
    bounds = np.cumsum([1, *[len(t) + 1 for t in texts]])
    return Words(data, starts, ends, np.diff(np.searchsorted(starts, bounds)))


def shingles(hashes: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words of a text, and their number per text.

    A text with fewer words, but at least one, gives its whole sequence as one.
    """
    ends = np.cumsum(counts)
    wide = np.maximum(counts - size + 1, np.minimum(counts, 1))
    first = np.repeat(ends - counts - (np.cumsum(wide) - wide), wide) + np.arange(wide.sum())
    left = np.repeat(ends, wide) - first
    with np.errstate(over="ignore"):
        total = np.zeros(len(first), np.uint64)
        for i in range(size):
            inside = left > i
            total = total * BASE + np.where(inside, hashes[np.minimum(first + i, len(hashes) - 1)], np.uint64(0)) if len(first) else total
    return mix(total), wide
