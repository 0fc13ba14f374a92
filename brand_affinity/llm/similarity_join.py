"""Near-duplicate documents: a Jaccard join on word n-grams by chosen paths.

Texts of the same words in the same order are copies; they form one node before
any comparison. A node's set holds its five-word shingles (a shorter text has one
shingle: all its words). Each run of the join splits the nodes again and again by
a token that they share: the shingle that a random order, drawn anew for every
run and depth, puts first. A group that is small enough, or that has reached the
last depth, is compared pair by pair. Similar sets share the chosen token with a
probability equal to their similarity, so the number of runs follows from the
target recall.

Inside a group, short sketches rule out most pairs, and the sets of the others
give their exact similarity. A pair counts only in the first run that brought it
together. Groups beyond the small size are cut into blocks, and each pair of
blocks is a cell of its own: no task gets more than two blocks, and only sums for
each node leave a task, never pairs.

Texts that are null or hold no word are classes of their own, without links.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.llm.tables import Tables, fixed_bytes, short_batches, whole_groups
from brand_affinity.llm.text_arrays import RangeHash, find_words, mix, shingles, slices, text_buffers

SIZE = 5
SIMILARITY = 0.8
RECALL = 0.99
DEPTH = 3
SMALL = 256
SKETCH = 64
#: So many of the largest groups, at most, are looked up without moving their rows.
HOT_GROUPS = 1000
#: About as many shingles are counted at a time.
RANGE_ELEMENTS = 500_000
#: Ids that may be broadcast: 16 MB.
MAX_BROADCAST_IDS = 2_000_000


def runs_for(recall: float, similarity: float, depth: int) -> int:
    """Runs after which a pair of this similarity has met with the wanted probability, even if split `depth` times."""
    return ceil(log(1 - recall) / log(1 - similarity**depth))


def _orders(n: int) -> list[tuple[np.uint64, np.uint64]]:
    seeds = mix(np.arange(1, 2 * n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return list(zip(seeds[:n], seeds[n:] | np.uint64(1)))


def _nodes_of(words) -> np.ndarray:
    """16 bytes for each text with words, from all its words in order."""
    first, last = words.offsets[:-1], words.offsets[1:]
    halves = [RangeHash()(h, first, last) for h in (words.hashes, mix(words.hashes + np.uint64(1)))]
    return np.stack(halves, axis=1).view(np.uint8)


def _binary(rows: np.ndarray, present: np.ndarray) -> pa.Array:
    """A binary array with the rows of a matrix of bytes where `present`, else null."""
    ends = np.concatenate([[0], np.cumsum(present * rows.shape[1])]).astype(np.int32)
    mask = pa.py_buffer(np.packbits(present, bitorder="little"))
    return pa.BinaryArray.from_buffers(pa.binary(), len(rows), [mask, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(rows[present]))])


def signatures(text, size: int, runs: int, depth: int):
    """Column: a text's node, the first shingles of all orders (`chosen`), and a sketch of its set."""
    orders = runs * depth + SKETCH

    @F.arrow_udf("struct<node:binary,chosen:array<bigint>,sketch:binary>")
    def sign(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashed, order = RangeHash(), _orders(orders)
        for texts in parts:
            raw, offsets = text_buffers(texts)
            out = []
            for i, j in slices(offsets):
                words = find_words(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], hashed)
                sets, bounds = shingles(words, size, hashed)
                present = np.diff(bounds) > 0
                least = np.zeros((j - i, orders), np.uint64)
                if present.any():
                    for k, (a, b) in enumerate(order):
                        least[present, k] = np.minimum.reduceat((sets ^ a) * b, bounds[:-1][present])
                n = runs * depth
                chosen = pa.ListArray.from_arrays(pa.array(np.arange(j - i + 1) * n, pa.int32()), pa.array(np.ascontiguousarray(least[:, :n]).view(np.int64).ravel()))
                sketch = (mix(least[:, n:]) & np.uint64(255)).astype(np.uint8)
                out.append(pa.StructArray.from_arrays([_binary(_nodes_of(words), present), chosen, _binary(sketch, present)], ["node", "chosen", "sketch"]))
            yield pa.concat_arrays(out) if out else pa.array([], pa.struct([("node", pa.binary()), ("chosen", pa.list_(pa.int64())), ("sketch", pa.binary())]))

    return sign(text)


def shingle_sets(text, size: int):
    """Column: a text's node and its set of shingles as sorted 8-byte hashes."""

    @F.arrow_udf("struct<node:binary,set:binary>")
    def sets(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashed = RangeHash()
        for texts in parts:
            raw, offsets = text_buffers(texts)
            nodes, found = [], []
            for i, j in slices(offsets):
                words = find_words(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i], hashed)
                own, bounds = shingles(words, size, hashed)
                nodes += [x.tobytes() for x in _nodes_of(words)]
                found += [np.unique(own[a:b]).tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.StructArray.from_arrays([pa.array(nodes, pa.binary()), pa.array(found, pa.binary())], ["node", "set"])

    # Declared non-deterministic so that a join on the node doesn't first run it over all documents to drop nulls.
    return sets.asNondeterministic()(text)


def _with_sizes(rows: DataFrame, tables: Tables) -> DataFrame:
    """`rows` with `n`, the size of their group, where it has company.

    Fewer than HOT_GROUPS groups can hold more than that fraction of all rows. Their sizes are broadcast.
    """
    sizes = tables.save(rows.groupBy("path").agg(F.count("*").alias("n")).where("n > 1"))
    most = rows.count() // HOT_GROUPS
    hot = sizes.where(F.col("n") > most)
    others = rows.join(F.broadcast(hot.select("path")), "path", "left_anti").join(sizes.where(F.col("n") <= most), "path")
    return rows.join(F.broadcast(hot), "path").unionByName(others)


def _split(nodes: DataFrame, tables: Tables, runs: int, depth: int, small: int) -> DataFrame:
    """(node, run, path, n): the last group of each node in each run, where it has company."""
    rows = nodes.select("node", F.posexplode(F.array(*[F.slice("chosen", r * depth + 1, depth) for r in range(runs)])).alias("run", "chosen"))
    rows = rows.withColumn("path", F.xxhash64("run", F.get("chosen", F.lit(0))))
    groups = []
    for d in range(depth):
        rows = tables.save(_with_sizes(rows, tables))
        done = F.lit(d == depth - 1) | (F.col("n") <= small)
        groups.append(rows.where(done).select("node", "run", "path", "n"))
        if d < depth - 1:
            rows = rows.where(~done).select("node", "run", "chosen", F.xxhash64("path", F.get("chosen", F.lit(d + 1))).alias("path"))
    out = groups[0]
    for g in groups[1:]:
        out = out.unionByName(g)
    return out


def _cells(groups: DataFrame, small: int) -> DataFrame:
    """Each node once for every cell it takes part in, with its groups in all runs (`paths`)."""
    own = groups.groupBy("node").agg(F.collect_list(F.struct("run", "path", "n")).alias("groups"))
    blocks = F.ceil(F.col("g.n") / small).cast("int")
    rows = own.select("node", "groups", F.explode("groups").alias("g"))
    rows = rows.withColumn("block", F.expr("pmod(xxhash64(node), ceil(g.n / %d))" % small).cast("int"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return rows.select(
        F.xxhash64("g.path", F.least("block", "other"), F.greatest("block", "other")).alias("cell"),
        "node",
        F.col("g.run").alias("run"),
        F.when(F.col("block") == F.col("other"), F.lit(-1)).otherwise(F.col("block")).alias("side"),
        "groups",
    )


def _paths(runs: int):
    """Column: the path of a node's group in each run, 0 for none."""
    of_run = F.map_from_entries(F.transform("groups", lambda g: F.struct(g["run"], g["path"])))
    return F.transform(F.sequence(F.lit(0), F.lit(runs - 1)), lambda r: F.coalesce(F.try_element_at(of_run, r), F.lit(0).cast("bigint")))


def _list_matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    a = column.combine_chunks()
    a = a.chunk(0) if isinstance(a, pa.ChunkedArray) else a
    return a.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _first_meeting(paths_a: np.ndarray, paths_b: np.ndarray, run: np.ndarray) -> np.ndarray:
    """Whether no run before `run` had both nodes in one group."""
    met = (paths_a == paths_b) & (paths_a != 0)
    return ~(met & (np.arange(met.shape[-1]) < run[..., None])).any(axis=-1)


def _candidates(runs: int, least: int):
    """Nodes of each cell that have a partner there by their sketches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches):
            cell, side, turn = (t[c].to_numpy() for c in ("cell", "side", "run"))
            sketch, paths = fixed_bytes(t["sketch"], SKETCH), _list_matrix(t["paths"], runs)
            hit = np.zeros(len(cell), bool)
            at, step = np.arange(len(cell)), 1
            while True:
                at = at[at + step < len(cell)]
                at = at[cell[at] == cell[at + step]]
                if not len(at):
                    break
                for some in np.array_split(at, len(at) // 100_000 + 1):
                    a = some[(side[some] == -1) | (side[some] != side[some + step])]
                    a = a[(sketch[a] == sketch[a + step]).sum(axis=1) >= least]
                    a = a[_first_meeting(paths[a], paths[a + step], turn[a])]
                    hit[a] = hit[a + step] = True
                step += 1
            if hit.any():
                yield from t.select(["cell", "node", "run", "side", "paths", "copies"]).filter(pa.array(hit)).to_batches()

    return run


def _common(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of each two sorted sets, counted for one range of hashes after another."""
    common = np.zeros((len(sets), len(sets)), np.float32)
    n = sum(map(len, sets)) // RANGE_ELEMENTS + 1
    limits = np.array([(k << 64) // n for k in range(1, n)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, limits), len(s)] for s in sets])
    for k in range(n):
        parts = [s[a:b] for s, a, b in zip(sets, cuts[:, k], cuts[:, k + 1])]
        _, which, counts = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), [len(s) for s in parts])
        shared = counts[which] > 1
        row, column = row[shared], (np.cumsum(counts > 1) - 1)[which[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        for a in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
            low, high = np.searchsorted(column, [a, a + 8192])
            part = np.zeros((len(sets), 8192), np.float32)
            part[row[low:high], column[low:high] - a] = 1
            common += part @ part.T
    return common


def _links(runs: int, similarity: float):
    """For each node of a cell: its links there, and a node that all linked to it have in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for t in whole_groups(batches):
            cell, side, turn, copies = (t[c].to_numpy() for c in ("cell", "side", "run", "copies"))
            node, data, paths = t["node"].to_pylist(), t["set"].to_pylist(), _list_matrix(t["paths"], runs)
            edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] + 1))
            out: list[tuple] = []
            for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
                sets = [np.frombuffer(x, np.uint64) for x in data[a:b]]
                size = np.array([len(s) for s in sets], np.float32)
                common = _common(sets)
                like = common >= np.float64(similarity) * (size[:, None] + size - common) - 1e-6
                own = side[a:b]
                like &= ((own[:, None] == -1) | (own[:, None] != own)) & _first_meeting(paths[a:b, None], paths[None, a:b], turn[a:b, None])
                np.fill_diagonal(like, False)
                if not like.any():
                    continue
                near = like | np.eye(b - a, dtype=bool)
                label = np.arange(b - a)
                while True:
                    new = np.where(near, label, b - a).min(axis=1)
                    if (new == label).all():
                        break
                    label = new
                n, texts = like @ copies[a:b], like.sum(axis=1)
                out += [(node[a + i], node[a + label[i]], int(n[i]), int(texts[i])) for i in np.flatnonzero(texts)]
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], ["node", "root", "links", "texts"])

    return run


def components(edges: DataFrame, tables: Tables) -> DataFrame:
    """(u, v): the smallest node v of each node u's connected component; v itself has no row.

    Each round links all neighbours of a node to the smallest of them, first those
    above it, then those below it, until every component is a star.
    """
    stars = tables.save(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u <> v").distinct())
    state = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        above = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = above.groupBy("u").agg(F.min("v").alias("m"))
        below = above.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars = tables.save(below.unionByName(least.withColumnRenamed("m", "v")).distinct())
        new = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if new == state:
            return stars
        state = new


def near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    size: int = SIZE,
    similarity: float = SIMILARITY,
    recall: float = RECALL,
    small: int = SMALL,
) -> DataFrame:
    """One row per document: id, class_id, n_copies, n_links, n_link_texts.

    class_id is the smallest id among all documents that links connect. n_copies
    counts the other documents with the same words, n_links all other documents
    at or above `similarity`, copies included, and n_link_texts the different
    texts among them. A class whose documents have no id has none either.
    """
    spark = short_batches(documents).sparkSession
    runs = runs_for(recall, similarity, DEPTH)
    kept, work = Tables(spark, "near-duplicates"), Tables(spark, "near-duplicates-work")
    marks = kept.save(documents.select(F.col(id_col).alias("id"), signatures(F.col(text_col), size, runs, DEPTH).alias("s")).select("id", "s.*"))
    nodes = work.save(
        marks.where("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("chosen").alias("chosen"), F.first("sketch").alias("sketch"))
    )
    cells = _cells(_split(nodes, work, runs, DEPTH, small), small).withColumn("paths", _paths(runs)).drop("groups")
    cells = cells.join(nodes.select("node", "copies", "sketch"), "node").select("cell", "node", "run", "side", "paths", "copies", "sketch")
    least = int(SKETCH * similarity - 4 * (SKETCH * similarity * (1 - similarity)) ** 0.5)
    schema = "cell bigint, node binary, run int, side int, paths array<bigint>, copies bigint"
    close = work.save(_by_cell(cells).mapInArrow(_candidates(runs, least), schema))

    ids = nodes.join(close.select("node").distinct(), "node", "left_semi").select(F.col("id").alias("own_id"))
    if ids.count() <= MAX_BROADCAST_IDS:
        ids = F.broadcast(ids)
    texts = documents.join(ids, F.col(id_col).eqNullSafe(F.col("own_id")), "left_semi").select(shingle_sets(F.col(text_col), size).alias("s")).select("s.*")
    sets = texts.groupBy("node").agg(F.first("set").alias("set"))
    pairs = close.join(sets, "node").select("cell", "node", "run", "side", "paths", "copies", "set")
    links = work.save(_by_cell(pairs).mapInArrow(_links(runs, similarity), "node binary, root binary, links bigint, texts bigint"))

    stars = components(links.select(F.col("node").alias("u"), F.col("root").alias("v")), work)
    counts = links.groupBy("node").agg(F.sum("links").alias("links"), F.sum("texts").alias("texts"))
    member = nodes.select("node", "id", "copies").join(stars.withColumnRenamed("u", "node"), "node", "left").withColumn("top", F.coalesce("v", "node")).join(counts, "node", "left")
    classes = member.groupBy("top").agg(F.min("id").alias("class_id"))
    found = kept.save(member.join(classes, "top").select("node", "class_id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("texts", F.lit(0)).alias("texts")))
    work.close()
    return marks.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce(F.col("copies") - 1, F.lit(0)).alias("n_copies"),
        F.coalesce(F.col("copies") - 1 + F.col("links"), F.lit(0)).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_link_texts"),
    )


def _by_cell(rows: DataFrame) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell")
