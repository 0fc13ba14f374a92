"""Packed id matrices: documents laid into fixed-length rows by best fit, longest piece first.

A document longer than a row is split into full rows and a rest, without losing an
id. Each piece then goes into the open row with the least room that still holds
it. A segment tree over the amounts of room finds that row in a few steps. Tasks
pack a bounded number of ids at a time, each on its own, so memory stays flat and
nothing is shuffled.

Null and empty texts take no room and appear in no row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brand_affinity.llm.tables import short_batches
from brand_affinity.llm.text_arrays import slices, spread, text_buffers
from brand_affinity.llm.token_ids import encoder

CAPACITY = 2048
#: Ids packed together: larger groups fill rows better and take more memory.
GROUP_IDS = 4_000_000


class RoomTree:
    """Open rows by their room, with a search for the least room that is enough."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.any = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        at = room + self.leaves
        while at and not self.any[at]:
            self.any[at] = 1
            at >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (row, room) of the fullest row with room for `length`, or None."""
        at = length + self.leaves
        while not self.any[at]:
            while at & 1:
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at + (not self.any[2 * at])
        room = at - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.any[at] = 0
            while at > 1 and not (self.any[at] or self.any[at ^ 1]):
                at >>= 1
                self.any[at] = 0
        return row, room


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, offset) of each piece, placed longest first."""
    row, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    tree, rows = RoomTree(capacity), 0
    for k in np.argsort(-lengths, kind="stable").tolist():
        n = int(lengths[k])
        found = tree.take(n)
        if found is None:
            found, rows = (rows, capacity), rows + 1
        row[k], offset[k] = found[0], capacity - found[1]
        if found[1] > n:
            tree.add(found[0], found[1] - n)
    return row, offset


def pack_rows(documents: DataFrame, ranks_path: str, capacity: int = CAPACITY, pad_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of the id matrix per row.

    ids and positions are binary, `capacity` little-endian uint16 (ids: uint32) values;
    positions restart at 0 with every segment. segment_ends are the cumulative
    lengths of the segments, doc_ids and doc_starts say what each segment holds.
    Padding after the last segment has pad_id and position 0.
    """
    if capacity > 65536:
        raise ValueError("positions are stored in 16 bits: capacity must be at most 65536")
    schema = T.StructType([
        T.StructField("row_id", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("positions", T.BinaryType()), T.StructField("segment_ends", T.ArrayType(T.IntegerType())),
        T.StructField("doc_ids", T.ArrayType(documents.schema[id_col].dataType)), T.StructField("doc_starts", T.ArrayType(T.LongType())),
    ])

    def rows_of(keys: pa.Array, ids: np.ndarray, offsets: np.ndarray, first: int) -> pa.RecordBatch:
        n = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], n) + spread(np.zeros(len(n), np.int64), n) * capacity
        doc = np.repeat(np.arange(len(n)), n)
        lengths = np.minimum(offsets[1:][doc] - starts, capacity)
        row, offset = best_fit(lengths, capacity)
        order = np.lexsort((offset, row))
        row, offset, starts, lengths, doc = (x[order] for x in (row, offset, starts, lengths, doc))
        count = int(row[-1]) + 1
        matrix, positions = np.full(count * capacity, pad_id, "<u4"), np.zeros(count * capacity, "<u2")
        to = spread(row * capacity + offset, lengths)
        matrix[to] = ids[spread(starts, lengths)]
        positions[to] = spread(np.zeros(len(lengths), np.int64), lengths)
        lists = pa.array(np.searchsorted(row, np.arange(count + 1)), pa.int32())
        binary = lambda m: pa.BinaryArray.from_buffers(pa.binary(), count, [None, pa.py_buffer((np.arange(count + 1) * m.itemsize * capacity).astype(np.int32)), pa.py_buffer(m)])
        columns = [
            pa.array(first + np.arange(count)), binary(matrix), binary(positions), pa.ListArray.from_arrays(lists, pa.array((offset + lengths).astype(np.int32))),
            pa.ListArray.from_arrays(lists, keys.take(pa.array(doc))), pa.ListArray.from_arrays(lists, pa.array(starts - offsets[doc])),
        ]
        return pa.RecordBatch.from_arrays(columns, schema.names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, row = encoder(ranks_path), TaskContext.get().partitionId() << 33
        waiting: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal row
            ids = np.concatenate([w[1] for w in waiting])
            offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(w[2]) for w in waiting]))])
            if len(ids):
                out = rows_of(pa.concat_arrays([w[0] for w in waiting]), ids, offsets, row)
                row += out.num_rows
                yield from (out.slice(i, 1000) for i in range(0, out.num_rows, 1000))
            waiting.clear()

        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for i, j in slices(text_buffers(texts)[1]):
                waiting.append((keys.slice(i, j - i), *encode(texts.slice(i, j - i))))
                if sum(len(w[1]) for w in waiting) >= GROUP_IDS:
                    yield from flush()
        if waiting:
            yield from flush()

    return short_batches(documents).select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)


def write_rows(rows: DataFrame, path: str) -> None:
    """Write the matrix as a new Parquet table compressed with zstd."""
    rows.write.option("compression", "zstd").parquet(path)


def unpack(rows: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every segment, read back from the matrix."""
    at = F.posexplode("segment_ends").alias("k", "end")
    begin = F.when(F.col("k") == 0, F.lit(0)).otherwise(F.element_at("segment_ends", F.greatest(F.col("k"), F.lit(1))))
    return rows.select("ids", "segment_ends", "doc_ids", "doc_starts", at).select(
        F.col("doc_ids")[F.col("k")].alias("doc_id"), F.col("doc_starts")[F.col("k")].alias("start"), F.substring("ids", begin * 4 + 1, (F.col("end") - begin) * 4).alias("ids")
    )
