"""Whole batches of texts as NumPy arrays: bytes, words, and hashes of any range of them.

A word is a run of digits, letters a-z and non-ASCII characters after lower-casing
A-Z. The UTF-8 bytes decide that alone, so a batch of texts is cut into words
without a loop over texts or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 250_000
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.zeros(256, bool)
IN_WORD[48:58] = IN_WORD[97:123] = IN_WORD[128:] = True


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the n + 1 offsets of its texts; null counts as empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    first, last = int(offsets[0]), int(offsets[-1])
    raw = np.frombuffer(texts.buffers()[2], np.uint8, last - first, first) if last > first else np.zeros(0, np.uint8)
    return raw, offsets - first


def slices(offsets: np.ndarray, most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most `most` bytes together, or a single longer text."""
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield i, j
        i = j


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every (start, length) range, one range after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values one to one."""
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _MIX
    return x ^ (x >> np.uint64(32))


class RangeHash:
    """64-bit hashes of ranges of a sequence, each from two prefix sums."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, np.uint64)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values)
        if len(self.powers) < n + 1:
            steps = np.full(n + 1, _BASE, np.uint64)
            steps[0] = 1
            self.powers = np.multiply.accumulate(steps)
            steps[1:] = pow(_BASE, -1, 1 << 64)
            self.inverse = np.multiply.accumulate(steps)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * self.powers[:n], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts: where they lie in `raw` (lower case), their hashes, and each text's range of words."""

    raw: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray


def find_words(raw: np.ndarray, offsets: np.ndarray, hashed: RangeHash, in_word: np.ndarray = IN_WORD) -> Words:
    """The words of texts, runs of the bytes that `in_word` marks."""
    raw = LOWER[raw]
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = in_word[raw]
    begins = inside[1:-1] & ~inside[:-2]
    finishes = inside[1:-1] & ~inside[2:]
    if len(raw):
        edges = offsets[:-1][offsets[:-1] < len(raw)]  # a word never runs on into the next text
        begins[edges] = inside[1:-1][edges]
        last = offsets[1:][offsets[1:] > 0] - 1
        finishes[last] = inside[1:-1][last]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(raw, starts, ends, hashed(raw, starts, ends), np.searchsorted(starts, offsets))


def shingles(words: Words, size: int, hashed: RangeHash) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every `size` consecutive words of each text, and the texts' offsets in them.

    A text of fewer words, but not none, has one shingle: all its words.
    """
    counts = np.diff(words.offsets)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    starts = spread(words.offsets[:-1], n)
    ends = starts + np.repeat(np.minimum(counts, size), n)
    return hashed(words.hashes, starts, ends), np.concatenate([[0], np.cumsum(n)])
