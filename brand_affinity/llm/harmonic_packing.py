"""Packing documents into training sequences by reciprocal length classes.

Class k holds the pieces of which k, but not k + 1, fit a sequence: lengths above
capacity / (k + 1), up to capacity / k. Every sequence of class k gets exactly k
pieces, so no search for room is needed, and each task packs the documents it
reads without looking at others: no shuffle, and no group that could grow hot.

Documents are first cut at full sequences, then at halves, quarters and so on, so
that all but a short last piece have a length that fills sequences exactly. What
is left of the classes when a task ends is laid end to end. Padding is so limited
to the short pieces' classes and one last sequence for each task.

Every document ends with `end_id`; null and empty texts have that id alone.
Repeated rows are packed as often as they come. Rerunning a task gives the same
sequences if its rows come in the same order, as they do from files.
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

CAPACITY = 1024
SMALLEST = 64  # shortest piece that a cut at a half, quarter, ... may leave


def with_end(ids: np.ndarray, offsets: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some documents with `end_id` after each, and their new offsets."""
    ends = offsets + np.arange(len(offsets))
    out = np.full(int(ends[-1]), end_id, np.uint32)
    out[spread(ends[:-1], np.diff(offsets))] = ids
    return out, ends


def cut(offsets: np.ndarray, capacity: int, smallest: int) -> np.ndarray:
    """Where pieces start: at full sequences, then at what halves, quarters, ... of one fit into the rest."""
    lengths = np.diff(offsets)
    full = lengths // capacity
    rest = lengths % capacity
    starts = [offsets[:-1], np.repeat(offsets[:-1], full) + spread(np.ones(len(full), np.int64), full) * capacity]
    size = capacity // 2
    while size >= smallest:
        starts.append(offsets[1:] - rest % size)
        size //= 2
    found = np.unique(np.concatenate(starts))
    return found[found < offsets[-1]]


def _pieces(keys: pa.Array, texts: pa.Array, encode, capacity: int, end_id: int, smallest: int) -> pa.Table:
    ids, offsets = with_end(*encode(texts), end_id)
    starts = cut(offsets, capacity, smallest)
    bounds = np.append(starts, offsets[-1])
    doc = np.searchsorted(offsets, starts, "right") - 1
    data = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
    return pa.table({"key": keys.take(pa.array(doc)), "start": starts - offsets[doc], "length": np.diff(bounds), "ids": data, "doc_tokens": np.diff(offsets)[doc]})


def _fill(pieces: pa.Table, capacity: int) -> tuple[pa.Table, np.ndarray, np.ndarray, pa.Table]:
    """(placed pieces, their sequence from 0, their offset, pieces that wait for more of their class)."""
    lengths = pieces["length"].to_numpy()
    per = capacity // lengths
    order = np.argsort(per, kind="stable")
    per = per[order]
    first = np.flatnonzero(np.diff(per, prepend=0))
    counts = np.diff(np.append(first, len(per)))
    rank = np.arange(len(per)) - np.repeat(first, counts)
    placed = rank < np.repeat(counts - counts % per[first], counts)
    taken, per, rank = order[placed], per[placed], rank[placed]
    new = rank % per == 0
    sequence = np.cumsum(new) - 1
    ends = np.cumsum(lengths[taken])
    begins = ends - lengths[taken]
    return pieces.take(taken), sequence, begins - begins[new][sequence] if len(taken) else begins, pieces.take(np.sort(order[~placed]))


def _lay_out(pieces: pa.Table, capacity: int) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """The last pieces end to end, cut where a sequence is full."""
    rows, at = [], 0
    for p in pieces.to_pylist():
        done = 0
        while done < p["length"]:
            n = min(p["length"] - done, capacity - at % capacity)
            rows.append((p | {"start": p["start"] + done, "length": n, "ids": p["ids"][4 * done : 4 * (done + n)]}, at // capacity, at % capacity))
            done, at = done + n, at + n
    return pa.Table.from_pylist([r[0] for r in rows], pieces.schema), np.array([r[1] for r in rows], np.int64), np.array([r[2] for r in rows], np.int64)


def pack(documents: DataFrame, ranks_path: str, capacity: int = CAPACITY, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text", smallest: int = SMALLEST) -> DataFrame:
    """One row per piece: its document, start, length, ids (little-endian uint32), the document's tokens, sequence_id and offset."""
    key = T.StructField(id_col, documents.schema[id_col].dataType)
    columns = [("start", "bigint"), ("length", "bigint"), ("ids", "binary"), ("doc_tokens", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint")]
    schema = T.StructType([key, *(T.StructField(c, T.LongType() if t == "bigint" else T.BinaryType()) for c, t in columns)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, waiting = encoder(ranks_path), None
        sequence = TaskContext.get().partitionId() << 33

        def rows(placed: pa.Table, of: np.ndarray, offset: np.ndarray) -> list[pa.RecordBatch]:
            table = placed.append_column("sequence_id", pa.array(sequence + of)).append_column("offset", pa.array(offset))
            return table.rename_columns(schema.names).to_batches()

        for batch in batches:
            keys, texts = batch.column(0), batch.column(1)
            for i, j in slices(text_buffers(texts)[1]):
                new = _pieces(keys.slice(i, j - i), texts.slice(i, j - i), encode, capacity, end_id, smallest)
                placed, of, offset, waiting = _fill(pa.concat_tables([waiting, new]) if waiting is not None else new, capacity)
                if len(of):
                    yield from rows(placed, of, offset)
                    sequence += int(of[-1]) + 1
        if waiting is not None and len(waiting):
            yield from rows(*_lay_out(waiting, capacity))

    return short_batches(documents).select(F.col(id_col), F.col(text_col)).mapInArrow(run, schema)
