"""Centroid clustering with heap-ordered bounds.

Every vector carries a gap: how much farther its second-nearest centroid is than its
own. As long as the centroids have drifted by less than that, the vector can't have a
new nearest one. Each cluster counts the drift that its vectors have met so far, and
keeps them in a heap by the count at which their gap expires. After a move of the
centroids only the expired ones are popped, compared with all centroids and pushed anew.

Vectors are whole numbers and their distances exact, so the result equals that of a
full comparison. They are stored once, in blocks dealt out by hash; each round joins
them with their heaps without moving them. A heap is a run of rows sorted by expiry.
Tasks return only the sums of vectors that changed their cluster.

Vectors that are null, hold a null or non-finite component or differ from `width`
in length take no part. Repeated rows count each time, and a row without an id is
clustered but never a first centroid. With fewer vectors than `k`, each starts a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.llm.tables import Tables
from brand_affinity.llm.top_k_search import quantised
from brand_affinity.session import checkpoint, static_partitioning

#: Larger components could make a squared distance that no long holds.
LARGEST = 1 << 27
HEAPS = "block bigint, rows binary, expiry binary, sizes binary, cluster int, moved array<bigint>"


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector to every centroid."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (vectors, centroids))
    if vectors.shape[1] * 4 * largest * largest < 1 << 53:  # floating-point products are exact as well, and faster
        v, c = vectors.astype(np.float64), centroids.astype(np.float64)
        return ((v * v).sum(axis=1)[:, None] - 2 * (v @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(axis=1) for c in centroids], axis=1)


class Heaps:
    """The heaps of one block of vectors, one for each cluster: (expiry, row), the earliest expiry first."""

    def __init__(self, rows: np.ndarray, expiry: np.ndarray, sizes: np.ndarray):
        ends = np.cumsum(sizes)[:-1]
        self.rows, self.expiry = np.split(rows, ends), np.split(expiry, ends)

    def pop(self, drift: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows whose gap has expired, and their clusters so far."""
        popped = []
        for c, (rows, expiry) in enumerate(zip(self.rows, self.expiry)):
            n = int(np.searchsorted(expiry, drift[c], "right"))
            popped.append(rows[:n])
            self.rows[c], self.expiry[c] = rows[n:], expiry[n:]
        return np.concatenate(popped), np.repeat(np.arange(len(popped)), [len(p) for p in popped])

    def push(self, rows: np.ndarray, expiry: np.ndarray, clusters: np.ndarray) -> None:
        order = np.lexsort((expiry, clusters))
        for c in np.unique(clusters).tolist():
            new = order[clusters[order] == c]
            at = np.searchsorted(self.expiry[c], expiry[new])
            self.rows[c], self.expiry[c] = np.insert(self.rows[c], at, rows[new]), np.insert(self.expiry[c], at, expiry[new])

    def clusters(self) -> np.ndarray:
        """The cluster of every row of the block."""
        out = np.zeros(sum(map(len, self.rows)), np.int32)
        for c, rows in enumerate(self.rows):
            out[rows] = c
        return out

    def stored(self) -> tuple[bytes, bytes, bytes]:
        return np.concatenate(self.rows).tobytes(), np.concatenate(self.expiry).tobytes(), np.array([len(r) for r in self.rows], np.int32).tobytes()


def assign(vectors: np.ndarray, heaps: Heaps | None, centroids: np.ndarray, drift: np.ndarray, moved: np.ndarray) -> Heaps:
    """Rescans the expired vectors, or all of a block without heaps. `moved` gathers (count, sum) changes by cluster."""
    k = len(centroids)
    if heaps is None:
        heaps = Heaps(np.zeros(0, np.int32), np.zeros(0), np.zeros(k, np.int32))
        rows, before = np.arange(len(vectors), dtype=np.int32), None
    else:
        rows, before = heaps.pop(drift)
    if not len(rows):
        return heaps
    v = vectors[rows].astype(np.int64)
    distances = squared_distances(v, centroids)
    nearest = distances.argmin(axis=1)  # the smaller number among equals
    if k > 1:
        two = np.sqrt(np.partition(distances, 1, axis=1)[:, :2].astype(np.float64))
        gap = two[:, 1] - two[:, 0] - 1e-9 * (1 + two[:, 1])  # less what rounding may add
    else:
        gap = np.full(len(rows), np.inf)
    heaps.push(rows, drift[nearest] + gap, nearest)
    changed = np.ones(len(rows), bool) if before is None else nearest != before
    counted = np.concatenate([np.ones((len(v), 1), np.int64), v], axis=1)[changed]
    np.add.at(moved, nearest[changed], counted)
    if before is not None:
        np.subtract.at(moved, before[changed], counted)
    return heaps


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            values = batch["v"].flatten().to_numpy()
            if np.abs(values).max() > LARGEST:
                raise ValueError(f"a component is larger than {LARGEST}: lower the scale")
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["id"])
            yield pa.record_batch([ids, pa.array([values.astype(np.int32).tobytes()], pa.binary())], ["ids", "vectors"])


def _read(row: dict, width: int, k: int) -> tuple[np.ndarray, Heaps | None]:
    vectors = np.frombuffer(row["vectors"], np.int32).reshape(-1, width)
    if row["sizes"] is None:
        return vectors, None
    return vectors, Heaps(*(np.frombuffer(row[name], kind) for name, kind in (("rows", np.int32), ("expiry", np.float64), ("sizes", np.int32))))


def _round(centroids: np.ndarray, drift: np.ndarray):
    """A task's blocks with new heaps, and at its end a row for each cluster whose count and sums it changed."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moved = np.zeros((k, 1 + width), np.int64)
        types = [pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.int32(), pa.list_(pa.int64())]
        names = ["block", "rows", "expiry", "sizes", "cluster", "moved"]
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                heaps = assign(*_read(row, width, k), centroids, drift, moved)
                yield pa.record_batch([pa.array([x], t) for x, t in zip((row["block"], *heaps.stored(), None, None), types)], names)
        for c in np.flatnonzero(moved.any(axis=1)).tolist():
            yield pa.record_batch([pa.array([x], t) for x, t in zip((None, None, None, None, c, moved[c].tolist()), types)], names)

    return run


def _results(centroids: np.ndarray):
    """(id, cluster, distance) of every vector of blocks with finished heaps."""
    k, width = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                vectors, heaps = _read(batch.slice(i, 1).select(["vectors", "rows", "expiry", "sizes"]).to_pylist()[0], width, k)
                clusters = heaps.clusters()
                off = vectors.astype(np.int64) - centroids[clusters]
                yield pa.record_batch([batch["ids"].slice(i, 1).flatten(), pa.array(clusters), pa.array((off * off).sum(axis=1))], ["id", "cluster", "distance"])

    return run


def first_centroids(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The `k` vectors whose '<seed>:<id>' has the smallest SHA-256, in that order."""
    hashed = vectors.where("id is not null").withColumn("h", F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256))
    return np.array([r.v for r in hashed.orderBy("h", "v").limit(k).collect()], np.int64)


def clusters(vectors: DataFrame, k: int = 16, rounds: int = 3, width: int = 64, scale: int = 64, seed: int = 1, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) of every vector after `rounds` moves of the centroids.

    Components count as floor(scale * x); a moved centroid is the componentwise floor of its vectors' mean.
    Distances are squared, and the inertias are their sums over the cluster and over all.
    """
    spark = vectors.sparkSession
    result = f"{id_col} bigint, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    whole = vectors.select(F.col(id_col).cast("bigint").alias("id"), quantised(F.col(vector_col), scale).alias("v")).where(F.size("v") == width)
    centroids = first_centroids(whole, k, seed)
    if not len(centroids):
        return spark.createDataFrame([], result)
    k = len(centroids)
    own, kept = Tables(spark, "cluster-heaps"), Tables(spark, "clusters")
    counts, sums, drift = np.zeros(k, object), np.zeros((k, width), object), np.zeros(k)
    with static_partitioning(spark):  # the blocks stay where they are; only their heaps, a few bytes a vector, are dealt out
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        blocks = whole.mapInArrow(_blocks, "ids array<bigint>, vectors binary").withColumn("block", F.monotonically_increasing_id())
        blocks = checkpoint(blocks.repartition(parts, "block"))
        heaps = None
        for turn in range(rounds + 1):
            if heaps is None:
                met = blocks.selectExpr("block", "vectors", "binary(null) rows", "binary(null) expiry", "binary(null) sizes")
            else:
                met = blocks.select("block", "vectors").join(heaps.hint("shuffle_hash"), "block")
            done = own.save(met.mapInArrow(_round(centroids, drift), HEAPS))
            heaps = done.where("block is not null").drop("cluster", "moved")
            if turn == rounds:
                break
            changes = done.where("block is null").groupBy("cluster").agg(*[F.expr(f"sum(moved[{i}])") for i in range(1 + width)])
            for c, n, *change in changes.collect():
                counts[c] += n
                sums[c] += np.array(change, object)
            new = np.array([[s // n for s in row] if n else old for n, row, old in zip(counts, sums, centroids.tolist())], np.int64)
            step = np.sqrt(((new - centroids) ** 2).sum(axis=1).astype(np.float64)) * (1 + 1e-9)
            others = np.array([np.delete(step, c).max(initial=0) for c in range(k)])
            centroids, drift = new, drift + step + others
        found = kept.save(blocks.select("block", "ids", "vectors").join(heaps.hint("shuffle_hash"), "block").mapInArrow(_results(centroids), "id bigint, cluster int, distance bigint"))
    own.close()
    inertia = {r.cluster: r.d for r in found.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    names = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    told = spark.createDataFrame([(c, d, sum(inertia.values()), names[c]) for c, d in inertia.items()], "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return found.join(F.broadcast(told), "cluster").select(F.col("id").alias(id_col), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
