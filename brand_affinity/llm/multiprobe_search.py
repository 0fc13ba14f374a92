"""Approximate nearest neighbours by inner product: multiprobe p-stable hashing.

A hash table cuts Gaussian projections of the vectors into steps; its buckets are the
combinations of steps. A query visits its own bucket and then perturbed ones, in the
order in which they are expected to hold near vectors: the closer the query lies to the
border of a step, the earlier the step beyond it. What the tables find is ranked by the
exact inner product of the original vectors. Largest inner products become smallest
distances by one added component that gives all vectors the same length.

`fit` chooses the number of projections, the step and the number of visited buckets. It
compares settings on a bounded sample of queries, whose true neighbours among all vectors
it computes, and takes the cheapest that finds the wanted share of them. All vectors are
indexed. Buckets that hold very many vectors or visits are cut into cells, so no task
gets a whole one. Queries that find fewer than k ids are searched again in full.

Vectors that are null, zero, or hold a null or non-finite component take no part;
shorter ones count as filled up with zeros. Ties go to the smaller id. An id with several
rows is one query and at most one match of each query, with the best score.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.llm.tables import Tables
from brand_affinity.llm.text_arrays import mix
from brand_affinity.operators.joins import checked_broadcast

SAMPLE_QUERIES, SAMPLE_VECTORS = 100, 4096
TABLES = 4
PROJECTIONS, STEPS, MOST_VISITS = (2, 4, 8, 12, 16), (0.5, 1.0, 2.0), 100
#: Most vectors, and most visits, of one cell; rows of one task's group.
CELL_ROWS, GROUP_ROWS = 8192, 65_536
MAX_BROADCAST_ROWS = 2_000_000


@cache
def visits(projections: int, most: int = MOST_VISITS) -> np.ndarray:
    """The buckets to visit, best first, as sets of the 2 x `projections` nearest borders to cross, by rank of their distance."""
    m = projections
    near = [j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(1, m + 1)]
    far = [1 - j / (m + 1) + j * (j + 1) / (4 * (m + 1) * (m + 2)) for j in range(m, 0, -1)]
    cost = near + far  # expected squares of the sorted distances
    found, heap = [()], [(cost[0], (0,))]
    while heap and len(found) < most:
        total, borders = heapq.heappop(heap)
        if not any(2 * m - 1 - b in borders for b in borders):  # a step has two borders; only one can be crossed
            found.append(borders)
        last = borders[-1]
        if last + 1 < 2 * m:
            heapq.heappush(heap, (total - cost[last] + cost[last + 1], borders[:-1] + (last + 1,)))
            heapq.heappush(heap, (total + cost[last + 1], borders + (last + 1,)))
    out = np.zeros((len(found), 2 * m), np.int64)
    for i, borders in enumerate(found):
        out[i, list(borders)] = 1
    return out


@dataclass(frozen=True)
class Hashing:
    """Projections of all tables, in steps; `visited` buckets per table found the share `recall` of the sample's neighbours."""

    directions: np.ndarray  # tables x projections x components and one more
    shift: np.ndarray  # tables x projections
    largest: float  # norm of the longest vector
    visited: int = 1
    recall: float = 0.0

    def places(self, vectors: np.ndarray, as_queries: bool) -> np.ndarray:
        norm = np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
        if as_queries:
            longer = np.concatenate([vectors / norm, np.zeros_like(norm)], axis=1)
        else:
            longer = np.concatenate([vectors / self.largest, np.sqrt(np.maximum(0, 1 - (norm / self.largest) ** 2))], axis=1)
        return np.einsum("nd,tmd->ntm", longer, self.directions, optimize=True) + self.shift

    def keys(self, steps: np.ndarray) -> np.ndarray:
        """The bucket of each combination of steps; the last two axes are tables and projections."""
        key = np.broadcast_to(np.arange(1, len(self.shift) + 1, dtype=np.uint64), steps.shape[:-1]).copy()
        for j in range(steps.shape[-1]):
            key = mix(key + steps[..., j].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return key.view(np.int64)

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """vector x table"""
        return self.keys(np.floor(self.places(vectors, False)))

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """query x visit x table"""
        place = self.places(vectors, True)
        steps = np.floor(place)
        inside, m = place - steps, place.shape[-1]
        order = np.argsort(np.concatenate([inside, 1 - inside], axis=-1), axis=-1)
        moves = (order[..., None] % m == np.arange(m)) * np.where(order < m, -1, 1)[..., None]
        crossed = np.einsum("vb,ntbm->nvtm", visits(m)[: self.visited].astype(np.float64), moves.astype(np.float64), optimize=True)
        return self.keys(steps[:, None] + crossed)


def _dense(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    a = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    a = pa.concat_arrays(a.chunks) if isinstance(a, pa.ChunkedArray) else a
    lengths, values = a.value_lengths().to_numpy(), a.flatten().to_numpy()
    out = np.zeros((len(a), width))
    out[np.repeat(np.arange(len(a)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    return out


def _best(q_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, id, score) of at least the k best ids for each query among all `vectors`."""
    rough = queries @ vectors.T
    rough[q_ids[:, None] == ids] = -np.inf
    enough = k * int(np.unique(ids, return_counts=True)[1].max())
    if len(ids) > enough:
        least = np.partition(rough, len(ids) - enough, axis=1)[:, [len(ids) - enough]]
        size = np.sqrt((queries * queries).sum(axis=1, keepdims=True) * (vectors * vectors).sum(axis=1).max())
        q, v = np.nonzero((rough >= least - 1e-12 * size) & (rough > -np.inf))
    else:
        q, v = np.nonzero(rough > -np.inf)
    score = np.concatenate([np.zeros(0)] + [(queries[q[a : a + 65536]] * vectors[v[a : a + 65536]]).sum(axis=1) for a in range(0, len(q), 65536)])  # the same for equal vectors, wherever they lie
    return _ranked(q_ids[q], ids[v], score, k)


def _ranked(q_ids: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's k best different ids."""
    order = np.lexsort((-score, ids, q_ids))
    q_ids, ids, score = q_ids[order], ids[order], score[order]
    first = np.ones(len(ids), bool)
    first[1:] = (ids[1:] != ids[:-1]) | (q_ids[1:] != q_ids[:-1])
    q_ids, ids, score = q_ids[first], ids[first], score[first]
    order = np.lexsort((ids, -score, q_ids))
    q_ids, ids, score = q_ids[order], ids[order], score[order]
    near = np.arange(len(ids)) - np.searchsorted(q_ids, q_ids) < k
    return q_ids[near], ids[near], score[near]


def _meet(vectors: DataFrame, queries: DataFrame, entries: int, width: int, k: int) -> DataFrame:
    """(query_id, id, score, rank): the k best of the vectors that share a bucket with a query.

    `vectors` has row, id, v and an array of buckets; `queries` the same with the buckets to visit.
    `entries` is the number of vectors over all buckets.
    """
    spark = vectors.sparkSession
    held = vectors.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))
    asked = queries.select(F.explode("buckets").alias("bucket")).groupBy("bucket").agg(F.count("*").alias("asks"))
    large = held.where(F.col("n") > CELL_ROWS).join(asked.where(F.col("asks") > CELL_ROWS), "bucket", "full")
    cuts = large.select("bucket", *[F.ceil(F.coalesce(F.col(c), F.lit(1)) / CELL_ROWS).cast("int").alias(name) for c, name in (("n", "parts"), ("asks", "turns"))])
    cuts, _ = checked_broadcast(cuts, MAX_BROADCAST_ROWS)
    groups = max(int(spark.conf.get("spark.sql.shuffle.partitions")), ceil(entries / GROUP_ROWS))

    def cells(rows: DataFrame, own: str, other: str) -> DataFrame:
        """A cell is one part of a bucket's vectors with one part of its visits."""
        found = rows.select("row", F.explode("buckets").alias("bucket")).join(cuts, "bucket", "left")
        mine = F.pmod(F.xxhash64("row"), F.coalesce(own, F.lit(1))).cast("int").alias(own)
        every = F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1)).alias(other)
        found = found.select("row", "bucket", mine, every).select("row", F.xxhash64("bucket", "parts", "turns").alias("cell"))
        grouped = found.groupBy(F.pmod("cell", F.lit(groups)).cast("int").alias("part"), "row").agg(F.collect_set("cell").alias("cells"))
        return grouped.join(rows.select("row", "id", "v"), "row").select("part", "cells", "id", "v")

    def flat(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """The cells in order, and the row of each."""
        column = table["cells"].combine_chunks()
        column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
        cell, row = column.flatten().to_numpy(), np.repeat(np.arange(len(table)), column.value_lengths().to_numpy())
        order = np.argsort(cell, kind="stable")
        return cell[order], row[order]

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(left) and len(right):
            q_ids, ids, q, v = left["id"].to_numpy(), right["id"].to_numpy(), _dense(left["v"], width), _dense(right["v"], width)
            (q_cell, q_row), (cell, row) = flat(left), flat(right)
            waiting = 0
            for c in np.intersect1d(q_cell, cell).tolist():
                asks, rows = (x[np.searchsorted(y, c) : np.searchsorted(y, c, "right")] for x, y in ((q_row, q_cell), (row, cell)))
                step = max(1, 2_000_000 // len(rows))
                for a in range(0, len(asks), step):
                    found.append(_best(q_ids[asks[a : a + step]], q[asks[a : a + step]], ids[rows], v[rows], k))
                    waiting += len(found[-1][0])
                if waiting > 1_000_000:
                    found, waiting = [_ranked(*(np.concatenate(x) for x in zip(*found)), k)], 0
        return pa.table(list(_ranked(*(np.concatenate(x) for x in zip(*found)), k)), ["query_id", "id", "score"])

    found = cells(queries, "turns", "parts").groupBy("part").cogroup(cells(vectors, "parts", "turns").groupBy("part"))
    found = found.applyInArrow(search, "query_id bigint, id bigint, score double").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _in_one_bucket(rows: DataFrame) -> DataFrame:
    return rows.withColumn("buckets", F.array(F.lit(0).cast("bigint")))


def _true_neighbours(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best matches of a few queries among all vectors: the query of each, by its place, and the vectors."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, near = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)), {}
        for batch in batches:
            if batch.num_rows:
                own, v = batch["id"].to_numpy(), _dense(batch["v"], queries.shape[1])
                best = _ranked(*(np.concatenate(x) for x in zip(best, _best(ids, queries, own, v, k))), k)
                left = set(best[1].tolist())
                near = {i: x for i, x in [*near.items(), *zip(own.tolist(), v)] if i in left}
        yield pa.record_batch([pa.array(x) for x in (*best, [near[i].tolist() for i in best[1].tolist()])] if len(best[0]) else [pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.float64()))], ["query_id", "id", "score", "v"])

    found = vectors.select("id", "v").mapInArrow(search, "query_id bigint, id bigint, score double, v array<double>")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    rows = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "v").collect()
    place = {q: i for i, q in enumerate(ids.tolist())}
    return np.array([place[r.query_id] for r in rows], np.int64), np.array([r.v for r in rows]).reshape(-1, queries.shape[1])


def fit(vectors: DataFrame, width: int, largest: float, k: int, recall: float, seed: int = 1) -> Hashing:
    """The cheapest hashing that finds the share `recall` of a sample's true neighbours."""
    by_hash = lambda rows, n: rows.orderBy(F.xxhash64("id", F.lit(seed)), "id", "row").limit(n)
    asked = {r.id: r.v for r in by_hash(vectors.where("q"), SAMPLE_QUERIES).select("id", "v").collect()}
    others = [r.v for r in by_hash(vectors, SAMPLE_VECTORS).select("v").collect()]
    dense = lambda rows: np.array([[*v, *[0.0] * (width - len(v))] for v in rows], np.float64).reshape(-1, width)
    queries, others = dense(asked.values()), dense(others)
    of, neighbours = _true_neighbours(vectors, np.array(list(asked), np.int64), queries, k)

    r, settings = np.random.default_rng(seed), []
    normal, uniform = r.normal(size=(TABLES, max(PROJECTIONS), width + 1)), r.random((TABLES, max(PROJECTIONS)))
    for m in PROJECTIONS:
        for step in STEPS:
            hashing = Hashing(normal[:, :m] / step, uniform[:, :m], largest, MOST_VISITS)
            probes, found, held = hashing.probes(queries), hashing.buckets(neighbours), hashing.buckets(others)
            reached = (probes[of] == found[:, None]).any(axis=2)  # neighbour x visit
            share = np.logical_or.accumulate(reached, axis=1).mean(axis=0) if len(of) else np.ones(probes.shape[1])
            enough = int(np.argmax(share >= recall)) if share[-1] >= recall else None
            if enough is None:
                continue
            hits = [np.isin(held[:, t], probes[i, : enough + 1, t]).mean() for i in range(len(queries)) for t in range(TABLES)]
            cost = sum(hits) / len(queries) + 1e-4 * (enough + 1)
            settings.append((cost, m, step, enough + 1, float(share[enough])))
    if not settings:  # one step holds everything
        return Hashing(normal[:, :1] * 1e-9, uniform[:, :1] * 0 + 0.5, largest, 1, 1.0)
    _, m, step, visited, share = min(settings)
    return Hashing(normal[:, :m] / step, uniform[:, :m], largest, visited, share)


def _hashed(hashing: Hashing, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = lambda a: pa.ListArray.from_arrays(pa.array(np.arange(len(a) + 1, dtype=np.int32) * a.shape[1]), pa.array(a.ravel()))
        for whole in batches:
            for a in range(0, whole.num_rows, 1000):
                batch = whole.slice(a, 1000)
                v = _dense(batch["v"], width)
                asks = np.flatnonzero(batch["q"].to_numpy(zero_copy_only=False))
                probes = lists(hashing.probes(v[asks]).reshape(len(asks), -1) if len(asks) else np.zeros((0, 1), np.int64))
                at = np.full(batch.num_rows, -1)
                at[asks] = np.arange(len(asks))
                yield pa.record_batch([*batch.columns, lists(hashing.buckets(v)), probes.take(pa.array(at, mask=at < 0))], ["row", "id", "v", "q", "buckets", "probes"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank from 1, id, score): the k nearest found among the other ids for every id with a row where `is_query` holds."""
    spark = vectors.sparkSession
    own, kept = Tables(spark, "hashed-vectors"), Tables(spark, "nearest")
    x = F.col("v")
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("v"), F.coalesce(is_query, F.lit(False)).alias("q"))
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = own.save(rows.where("id is not null").where(finite & F.exists(x, lambda c: c != 0)).select(F.monotonically_increasing_id().alias("row"), "id", "v", "q"))
    square = F.aggregate(x, F.lit(0.0), lambda s, c: s + c * c)
    n, n_queries, width, largest = rows.agg(F.count("*"), F.count_if("q"), F.max(F.size("v")), F.sqrt(F.max(square))).first()
    if not n_queries:
        return spark.createDataFrame([], f"query_id bigint, rank int, {id_col} bigint, score double")
    hashing = fit(rows, width, largest, k, recall, seed)
    hashed = own.save(rows.mapInArrow(_hashed(hashing, width), "row bigint, id bigint, v array<double>, q boolean, buckets array<bigint>, probes array<bigint>"))
    queries = hashed.where("q").select("row", "id", "v", F.array_distinct("probes").alias("buckets"))
    found = own.save(_meet(hashed, queries, n * TABLES, width, k))
    short = own.save(queries.join(found.where(F.col("rank") == k).select(F.col("query_id").alias("id")), "id", "left_anti"))
    if not short.isEmpty():
        rest = _meet(_in_one_bucket(hashed), _in_one_bucket(short), n, width, k)
        found = found.join(short.select(F.col("id").alias("query_id")).distinct(), "query_id", "left_anti").unionByName(rest)
    found = kept.save(found.select("query_id", "rank", F.col("id").alias(id_col), "score"))
    own.close()
    return found
