"""Exact top-k search by inner product, with an impact-ordered index scored level by level.

Components are whole numbers. A posting is one component of one vector, its
impact the component's size. The index of a shard holds each posting once, in
segments: one for each component and each range of impacts from one power of two
up to the next. A few queries at a time take the segments from the highest impact
down. After a level, every vector's score so far and the norm of its postings still
to come bound its final score. A query stops when its bounds prove that few vectors
can still be among its best; those are scored again exactly. Without that proof it
goes on to the last segment.

Queries and vectors meet in blocks: each pair of a query block and a shard is one
group, bounded in bytes whatever the number of components. Vectors that are null, or
hold a null or non-finite component, take no part. Shorter vectors count as filled up
with zeros. Ties go to the smaller id. An id can have several rows. It is then one
query and at most one match of each query, with the best score that any of its vectors
reach. An empty table gives no rows. Other columns are not read, whatever their names.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 32_000_000  # of 8-byte components in one block of queries or one shard
LEAST_ROWS = 1_024  # smaller shards aren't worth a group
SCORES = 2_000_000  # partial scores that a task holds at once
TOGETHER = 16  # segments that are added to the scores in one product


def quantised(vector: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component; null if the vector or one of its components is null or not finite."""
    x = F.transform(vector, lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.when(whole, F.transform(x, lambda v: F.floor(v * scale)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix, in the smallest type that holds their components."""
    ends = [(c.flatten().to_numpy(), c.value_lengths().to_numpy()) for c in column.chunks]
    most = max((max(int(v.max()), -int(v.min()) - 1) for v, _ in ends if len(v)), default=0)
    out = np.zeros((len(column), width), next(t for t in (np.int16, np.int32, np.int64) if most <= np.iinfo(t).max))
    first = 0
    for values, lengths in ends:
        begins = np.cumsum(lengths) - lengths
        out[first + np.repeat(np.arange(len(lengths)), lengths), np.arange(len(values)) - np.repeat(begins, lengths)] = values
        first += len(lengths)
    return out


class ImpactIndex:
    """The postings of one shard: for each level of impact, highest first, the (component, rows, values) of its segments."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        levels: dict[int, list[tuple[int, np.ndarray, np.ndarray]]] = {}
        for c in range(vectors.shape[1]):
            rows = np.flatnonzero(vectors[:, c]).astype(np.int32)
            level = np.frexp(np.abs(vectors[rows, c].astype(np.float64)))[1]
            order = np.argsort(-level, kind="stable")
            rows, level = rows[order], level[order]
            values = vectors[rows, c]
            edges = np.flatnonzero(np.diff(level, prepend=-1, append=-1)) if len(rows) else np.zeros(0, int)
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                levels.setdefault(int(level[a]), []).append((c, rows[a:b], values[a:b]))
        self.segments = [levels[level] for level in sorted(levels, reverse=True)]
        self.left, rest = [], np.zeros(len(vectors))  # for each level, the norm of each row's postings below it
        for segments in reversed(self.segments):
            self.left.append(np.sqrt(rest).astype(np.float32))
            for _, rows, values in segments:
                rest[rows] += values.astype(np.float64) ** 2
        self.left.reverse()
        self.norm = np.sqrt(rest)

    def search(self, queries: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each query the (row, score) of all vectors that can be among its k best, in no order; `own` ids are left out."""
        n = len(self.vectors)
        enough = (k + 1) * int(np.unique(ids, return_counts=True)[1].max(initial=1))  # rows that hold k ids besides the query's own
        few = 4 * enough + 60
        out: list = [None] * len(queries)
        kind = np.float64 if np.int64 in (queries.dtype, self.vectors.dtype) else np.float32
        rounding = queries.shape[1] * np.finfo(kind).eps
        active, q = np.arange(len(queries)), queries.astype(kind)
        norm = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        so_far = np.zeros((len(queries), n), kind)
        postings, since = sum(len(r) for s in self.segments for _, r, _ in s), 0
        for level, segments in enumerate(self.segments):
            for first in range(0, len(segments), TOGETHER):
                some = segments[first : first + TOGETHER]
                spread_out = np.zeros((len(some), n), kind)
                for i, (_, rows, values) in enumerate(some):
                    spread_out[i, rows] = values
                    since += len(rows)
                so_far += q[:, [c for c, _, _ in some]] @ spread_out
            last = level == len(self.segments) - 1
            if not last and (n <= few or 8 * since < postings):
                continue  # too little is new for a proof
            since = 0
            slack = norm[:, None] * (self.left[level] * (1 + 1e-6) + 2 * rounding * self.norm) + 1e-6
            possible = np.ones(so_far.shape, bool)
            if n > enough:
                possible = so_far + slack >= np.partition(so_far - slack, n - enough, axis=1)[:, n - enough, None]
            stop = (possible.sum(axis=1) <= few) | last
            for i in np.flatnonzero(stop).tolist():
                out[active[i]] = self._exact(queries[active[i]], np.flatnonzero(possible[i]), ids, own[active[i]], k)
            active, so_far, q, norm = active[~stop], so_far[~stop], q[~stop], norm[~stop]
            if not len(active):
                break
        for i in active.tolist():  # only zeros in the shard
            out[i] = self._exact(queries[i], np.arange(n), ids, own[i], k)
        return out

    def _exact(self, query: np.ndarray, rows: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        rows = rows[ids[rows] != own]
        score = self.vectors[rows].astype(np.int64) @ query.astype(np.int64)
        best = np.lexsort((ids[rows], -score))
        best = best[np.sort(np.unique(ids[rows[best]], return_index=True)[1])[:k]]  # each id where it is first
        return rows[best], score[best]


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """(query_id, rank from 1, id, score): the k best other ids for every id with a row where `is_query` holds."""
    spark = vectors.sparkSession
    whole = vectors.select(F.col(id_col).cast("bigint").alias("id"), quantised(F.col(vector_col), scale).alias("v"), is_query.alias("q")).where("v is not null and id is not null")
    n, n_queries, width = whole.agg(F.count("*"), F.count_if("q"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    most = max(1, BLOCK_BYTES // (8 * max(1, width)))
    blocks = max(1, ceil(n_queries / most))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(1, ceil(n / min(most, max(LEAST_ROWS, n * blocks / tasks))))

    place = lambda name, parts: F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias(name)
    every = lambda name, parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias(name)
    queries = whole.where("q").select("id", "v", place("block", blocks), every("shard", shards))
    others = whole.select("id", "v", place("shard", shards), every("block", blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.zeros(0, np.int64),) * 3]
        if len(left) and len(right):
            q_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
            q, index = _matrix(left["v"], width), ImpactIndex(_matrix(right["v"], width))
            step = max(1, SCORES // len(ids))
            for a in range(0, len(q), step):
                for own, (rows, score) in zip(q_ids[a : a + step], index.search(q[a : a + step], ids, q_ids[a : a + step], k)):
                    found.append((np.full(len(rows), own), ids[rows], score))
        return pa.table([np.concatenate(x) for x in zip(*found)], ["query_id", "id", "score"])

    found = queries.groupBy("block", "shard").cogroup(others.groupBy("block", "shard")).applyInArrow(search, "query_id bigint, id bigint, score bigint")
    found = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
