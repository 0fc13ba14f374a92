"""Benchmark decontamination: every passage of a test item that documents repeat word for word.

Wu-Manber multi-pattern search over words. The test strings are all windows of
ten consecutive words of an item (an item of fewer words is one window). A shift
table, indexed by two-word blocks, says how far a search position may jump
because no test string ends sooner; most words are never looked at. Where the
shift is zero, the block's hash bucket names the test strings to try, and a
comparison of the words themselves decides. All lanes of a batch of documents
take their jumps together, as NumPy arrays.

Null, empty and wordless texts hold nothing. Repeated items count once, and an
item without an id marks words but is not listed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.llm.tables import short_batches
from brand_affinity.llm.text_arrays import RangeHash, Words, find_words, slices, spread, text_buffers

WINDOW = 10
#: Words of test items that a task holds at a time, some 100 bytes each. More items are searched in several turns.
MAX_ITEM_WORDS = 1_000_000
LANE = 512
HITS = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


@dataclass
class _Strings:
    """All test strings of one length, with their shift table and buckets."""

    size: int
    shift: np.ndarray
    keys: np.ndarray  # bucket in the high bits, window hash below; sorted
    first: np.ndarray  # each string's first word among the items' words
    item: np.ndarray


@dataclass
class TestStrings:
    items: list[str | None]
    words: Words
    by_size: list[_Strings]


def _block(hashes: np.ndarray, last: np.ndarray, size: int, bits: int) -> np.ndarray:
    """The shift table's index of the block that ends at each position."""
    h = hashes[last]
    if size > 1:
        h = h * np.uint64(0x9E3779B97F4A7C15) + hashes[last - 1]
    return ((h * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - bits)).astype(np.int64)


def _key(block: np.ndarray, window: np.ndarray, bits: int) -> np.ndarray:
    return (block.astype(np.uint64) << np.uint64(64 - bits)) | (window >> np.uint64(bits))


_BITS = 20


def compile_strings(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> TestStrings:
    """Tables for the search of every window of the (id, text) items."""
    hashed = RangeHash()
    words = find_words(*text_buffers(pa.array([text for _, text in items], pa.string())), hashed)
    counts = np.diff(words.offsets)
    by_size = []
    for size in range(1, window + 1):
        n = np.where(counts >= window, counts - window + 1, 0) if size == window else (counts == size).astype(np.int64)
        if not n.sum():
            continue
        first = spread(words.offsets[:-1], n)
        last = first + size - 1
        block = 2 if size > 1 else 1
        shift = np.full(1 << _BITS, size - block + 1, np.int16)
        for back in range(size - block, -1, -1):  # the nearest end comes last and stays
            at = _block(words.hashes, last - back, size, _BITS)
            shift[at] = np.minimum(shift[at], back)
        keys = _key(_block(words.hashes, last, size, _BITS), hashed(words.hashes, first, last + 1), _BITS)
        order = np.argsort(keys, kind="stable")
        by_size.append(_Strings(size, shift, keys[order], first[order], np.repeat(np.arange(len(items)), n)[order]))
    return TestStrings([None if i is None else str(i) for i, _ in items], words, by_size)


def _same(a: Words, a_first: np.ndarray, b: Words, b_first: np.ndarray, size: int) -> np.ndarray:
    """Whether `size` words of `a` and of `b` are the same, byte by byte."""
    x, y = spread(a_first, np.full(len(a_first), size)), spread(b_first, np.full(len(b_first), size))
    n = a.ends[x] - a.starts[x]
    same = n == b.ends[y] - b.starts[y]
    x, y, n, at = x[same], y[same], n[same], np.flatnonzero(same)
    unlike = a.raw[spread(a.starts[x], n)] != b.raw[spread(b.starts[y], n)]
    same[at[np.repeat(np.arange(len(n)), n)[unlike]]] = False
    return same.reshape(-1, size).all(axis=1)


def search(words: Words, strings: TestStrings, hashed: RangeHash) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, number of words, item) of every occurrence."""
    found = [(np.zeros(0, np.int64),) * 3]
    for s in strings.by_size:
        lanes = -(-np.maximum(np.diff(words.offsets) - s.size + 1, 0) // LANE)
        at = spread(np.zeros(len(lanes), np.int64), lanes) * LANE + np.repeat(words.offsets[:-1] + s.size - 1, lanes)
        stop = np.minimum(at + LANE, np.repeat(words.offsets[1:], lanes))
        stops = []
        while len(at):
            shift = s.shift[_block(words.hashes, at, s.size, _BITS)]
            stops.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            go = at < stop
            at, stop = at[go], stop[go]
        last = np.concatenate(stops) if stops else np.zeros(0, np.int64)
        keys = _key(_block(words.hashes, last, s.size, _BITS), hashed(words.hashes, last - s.size + 1, last + 1), _BITS)
        low = np.searchsorted(s.keys, keys)
        n = np.searchsorted(s.keys, keys, "right") - low
        first, string = np.repeat(last - s.size + 1, n), spread(low, n)
        same = _same(words, first, strings.words, s.first[string], s.size)
        found.append((first[same], np.full(int(same.sum()), s.size), s.item[string[same]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _hits(texts: pa.Array, blocks: list[TestStrings], hashed: RangeHash) -> pa.Array:
    raw, offsets = text_buffers(texts)
    out = []
    for i, j in slices(offsets, 1_000_000):  # long slices give each jump more lanes
        words = find_words(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], hashed)
        n_docs, n_words = j - i, len(words.hashes)
        edge, pairs = np.zeros(n_words + 1, np.int64), []
        for strings in blocks:
            first, size, item = search(words, strings, hashed)
            np.add.at(edge, first, 1)
            np.add.at(edge, first + size, -1)
            doc = np.searchsorted(words.offsets, first, "right") - 1
            pairs += [(d, strings.items[k]) for d, k in set(zip(doc.tolist(), item.tolist())) if strings.items[k] is not None]
        hit = np.concatenate([[False], np.cumsum(edge)[:-1] > 0, [False]])
        begins = hit[1:-1] & ~hit[:-2]
        inner = words.offsets[:-1][words.offsets[:-1] < n_words]
        begins[inner] = hit[1:-1][inner]
        finishes = hit[1:-1] & ~hit[2:]
        inner = words.offsets[1:][words.offsets[1:] > 0] - 1
        finishes[inner] = hit[1:-1][inner]
        begins, finishes = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
        lists = np.searchsorted(begins, words.offsets)
        base = np.repeat(words.offsets[:-1], np.diff(lists))
        spans = pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.StructArray.from_arrays([pa.array(begins - base), pa.array(finishes - base)], ["start", "end"]))
        items: list[list[str]] = [[] for _ in range(n_docs)]
        for d, item in sorted(set(pairs)):
            items[d].append(item)
        out.append(pa.StructArray.from_arrays([pa.array(np.diff(words.offsets)), spans, pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"]))
    return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("items", pa.list_(pa.string()))]))


def item_blocks(benchmark: DataFrame, item_col: str, text_col: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The test items in turns of at most about MAX_ITEM_WORDS words."""
    block, size = [], 0
    for item, text in benchmark.select(F.col(item_col).cast("string"), text_col).distinct().toLocalIterator():
        n = len(text or "") // 2 + 1
        if block and size + n > MAX_ITEM_WORDS:
            yield block
            block, size = [], 0
        block.append((item, text))
        size += n
    yield block


def find_items(documents: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW, into: str = "hits") -> DataFrame:
    """`documents` with a column of what each text repeats of the test items.

    It holds n_words, the merged spans of repeated words (start, end; from 0, end
    not included), and the ids of the items as sorted strings.
    """
    spark = short_batches(documents).sparkSession
    merged = None
    for block in item_blocks(benchmark, item_col, item_text_col):
        tables = spark.sparkContext.broadcast(block)

        @F.arrow_udf(HITS)
        def hits(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
            strings, hashed = compile_strings(tables.value, window), RangeHash()
            for texts in parts:
                yield _hits(texts, [strings], hashed)

        found = hits.asNondeterministic()(F.col(text_col))  # run once, also under a filter
        if merged is None:
            documents, merged = documents.withColumn(into, found), True
        else:
            documents = documents.withColumn(into, _union(F.col(into), found))
    return documents


def _union(a, b):
    """What two turns found in the same text."""
    spans = F.array_sort(F.concat(a["spans"], b["spans"]))
    last = F.struct(F.lit(-1).cast("bigint").alias("start"), F.lit(-1).cast("bigint").alias("end"))
    merged = F.aggregate(
        spans,
        F.slice(F.array(last), 1, 0),
        lambda done, s: F.when(
            (F.size(done) > 0) & (F.element_at(done, -1)["end"] >= s["start"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], s["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(s))),
    )
    return F.struct(a["n_words"].alias("n_words"), merged.alias("spans"), F.array_sort(F.array_union(a["items"], b["items"])).alias("items"))
