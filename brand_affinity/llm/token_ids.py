"""Token ids of whole texts, at the speed of a table lookup for known words.

A byte-level BPE never merges across its pre-tokens, and a single space between
two other characters always starts one. So a text can be cut at such spaces,
each piece ("word" below) encoded on its own, and the ids put together again:
the result is exactly what the tokenizer returns for the whole text. Words
repeat, so most are answered by a fixed-size table; only the others are encoded.
"""

from __future__ import annotations

import base64
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa

from brand_affinity.llm.text_arrays import RangeHash, slices, spread, text_buffers

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: How this vocabulary cuts a text into pre-tokens.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WIDTH = 8  # ids that a table row holds; longer words are encoded each time
_LONG = 200  # bytes; longer words are encoded each time


def _safe_bytes() -> tuple[np.ndarray, np.ndarray]:
    """Bytes that can stand next to a word's first space; none of them can belong to white space."""
    follows, lead = np.zeros(256, bool), np.zeros(256, bool)
    follows[0x21:0x7F] = True
    follows[0xC3:0xE0] = True
    follows[0xE4:0xF5] = True
    lead[0xC3:0xE0] = True
    return follows, lead


_FOLLOWS, _LEAD = _safe_bytes()
_PRINTS = np.zeros(256, bool)
_PRINTS[0x21:0x7F] = True


class TokenIds:
    """Encodes Arrow string arrays with the byte-level BPE whose ranks are in the file `path`.

    `table_bits` sets the size of the table of known words (2^bits rows of 44 bytes).
    Strings of special tokens in a text are ordinary text.
    """

    def __init__(self, path: str, table_bits: int = 18):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, Path(path).read_bytes().splitlines())}
        self.encoding = tiktoken.Encoding("byte_bpe", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.token_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.token_bytes[rank] = len(token)
        self.shift = np.uint64(64 - table_bits)
        self.keys = np.zeros(1 << table_bits, np.uint64)
        self.ids = np.zeros((1 << table_bits, _WIDTH), np.uint32)
        self.sizes = np.zeros(1 << table_bits, np.int32)
        self.hashed = RangeHash()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): the ids of all texts in order, and the n + 1 offsets of the texts in them."""
        raw, offsets = text_buffers(texts)
        parts, counts = [], [np.zeros(1, np.int64)]
        for i, j in slices(offsets):
            ids, n = self._slice(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
            parts.append(ids)
            counts.append(n)
        return np.concatenate(parts) if parts else np.zeros(0, np.uint32), np.cumsum(np.concatenate(counts))

    def _slice(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(raw)
        if not n:
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        starts = np.flatnonzero(raw == 32)
        starts = starts[(starts > 1) & (starts < n - 1)]
        before = raw[starts - 1]
        starts = starts[(_PRINTS[before] | ((before >= 0x80) & _LEAD[raw[starts - 2]])) & _FOLLOWS[raw[starts + 1]]]
        begins = np.zeros(n + 1, bool)
        begins[starts] = True
        begins[offsets] = True
        bounds = np.flatnonzero(begins)
        starts, lengths = bounds[:-1], np.diff(bounds)

        keys = self.hashed(raw, starts, bounds[1:]) | np.uint64(1)
        rows = (keys >> self.shift).astype(np.int64)

        sizes = self.sizes[rows]
        missed = np.flatnonzero((self.keys[rows] != keys) | (lengths > _LONG))
        if len(missed):
            _, first, which = np.unique(keys[missed], return_index=True, return_inverse=True)
            if lengths[missed].max() > _LONG:  # long runs without a space are told apart by place, not by key
                first, which = np.arange(len(missed)), np.arange(len(missed))
            at = missed[first]
            edge = np.isin(starts[at], offsets) | np.isin(bounds[at + 1], offsets)
            new, new_sizes = self._encode(raw, starts[at], lengths[at], edge)
            new_starts = np.cumsum(new_sizes) - new_sizes
            sizes[missed] = new_sizes[which]
        ends = np.cumsum(sizes)
        out = np.empty(int(ends[-1]), np.uint32)
        begin = ends - sizes
        known = np.ones(len(rows), bool)
        known[missed] = False
        own, own_begin, own_sizes = rows[known], begin[known], sizes[known]
        for k in range(_WIDTH):
            if k:
                more = own_sizes > k
                own, own_begin, own_sizes = own[more], own_begin[more], own_sizes[more]
            out[own_begin + k] = self.ids[own, k]
        if len(missed):
            out[spread(begin[missed], sizes[missed])] = new[spread(new_starts[which], new_sizes[which])]
            keep = (new_sizes <= _WIDTH) & (lengths[at] <= _LONG)
            kept = rows[at[keep]]
            kept, last = np.unique(kept[::-1], return_index=True)
            source = np.flatnonzero(keep)[::-1][last]
            self.keys[kept] = keys[at[source]]
            self.sizes[kept] = new_sizes[source]
            for k in range(_WIDTH):
                more = new_sizes[source] > k
                self.ids[kept[more], k] = new[new_starts[source[more]] + k]
        total = np.concatenate([[0], ends])
        return out, np.diff(total[np.searchsorted(bounds, offsets)])

    def _encode(self, raw: np.ndarray, starts: np.ndarray, lengths: np.ndarray, edge: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some words, and how many each has. Words at the edge of a text may not touch others."""
        text = lambda part: part.tobytes().decode("utf-8", "replace")
        inner = ~edge
        joined = np.asarray(self.encoding.encode_ordinary(text(raw[spread(starts[inner], lengths[inner])])), np.uint32)
        ends = np.searchsorted(np.cumsum(self.token_bytes[joined]), np.cumsum(lengths[inner])) + 1
        alone = [self.encoding.encode_ordinary(text(raw[a : a + n])) for a, n in zip(starts[edge].tolist(), lengths[edge].tolist())]
        sizes = np.empty(len(starts), np.int64)
        sizes[inner] = np.diff(ends, prepend=0)
        sizes[edge] = [len(ids) for ids in alone]
        out, begin = np.empty(int(sizes.sum()), np.uint32), np.cumsum(sizes) - sizes
        out[spread(begin[inner], sizes[inner])] = joined
        out[spread(begin[edge], sizes[edge])] = [i for ids in alone for i in ids]
        return out, sizes


@cache
def encoder(path: str) -> TokenIds:
    """The one encoder of a worker process, with the words it has met."""
    return TokenIds(path)
