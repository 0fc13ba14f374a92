"""Phrase collocations: word sequences that occur together far more often than their parts do elsewhere.

Texts are cut into pieces at sentence signs and line ends, and pieces into words at spaces
and tabs, after lower-casing A-Z. Counting every phrase of a large corpus exactly would
keep a counter for each phrase that occurs once. Two passes avoid that:

1. Every task counts the hashes of its phrases, and the counts meet in parts by hash. Each
   part keeps a Misra-Gries summary: when it grows past its capacity, a multiple of the part's
   occurrences divided by the threshold, one amount is subtracted from all counters and those
   at zero leave. The sum of these amounts stays below the threshold, so every phrase that
   reaches the threshold survives. The survivors are marked in a bit filter of fixed size.
2. The texts are read again, and the phrases that pass the filter counted exactly, by their
   words. A task hands on its counts in packets, one for each part, and each part adds up its
   packets. A phrase that passes the filter by chance fails the threshold here.

Counts are kept per language; a missing language is 'und', a missing text has no words.
Repeated texts count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.llm.tables import Tables, short_batches
from brand_affinity.llm.text_arrays import RangeHash, Words, find_words, mix, slices, spread, text_buffers

LONGEST = 4
#: Bytes of text whose phrases share one summary, and the bits of the filter (32 MB).
PART_BYTES, FILTER_BITS = 32_000_000, 28
#: Counters of a summary for each phrase that can reach the threshold.
SPARE = 4
#: Occurrences that a task counts before it hands them on, and exact counts that it keeps.
COUNT_AT_ONCE, MOST_KEPT, MOST_KEPT_BYTES = 2_000_000, 1_000_000, 32_000_000

CUTS = np.zeros(256, bool)
CUTS[list(b".,;:!?\n\v\f\r")] = True
IN_WORD = ~CUTS
IN_WORD[list(b" \t")] = False


def phrases(words: Words, seeds: np.ndarray, longest: int, hashed: RangeHash) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, first word, hash) of all phrases of 1 to `longest` words. `seeds` tells apart texts of different languages."""
    n = len(words.starts)
    text = np.repeat(np.arange(len(seeds)), np.diff(words.offsets))
    piece = np.cumsum(CUTS[words.raw])[words.starts] if n else np.zeros(0, np.int64)
    begins = np.ones(n, bool)
    begins[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(begins)
    end = np.repeat(np.append(at[1:], n), np.diff(np.append(at, n)))  # of each word's piece
    for size in range(1, longest + 1):
        first = np.flatnonzero(np.arange(n) + size <= end)
        yield size, first, mix(hashed(words.hashes, first, first + size) + seeds[text[first]])


def _texts(batches: Iterator[pa.RecordBatch], hashed: RangeHash) -> Iterator[tuple[Words, list[str], np.ndarray]]:
    """Words of slices of texts, with each text's language and its seed."""
    for batch in batches:
        raw, offsets = text_buffers(batch["text"])
        langs, (lang_bytes, lang_offsets) = batch["lang"].to_pylist(), text_buffers(batch["lang"])
        seeds = hashed(lang_bytes, lang_offsets[:-1], lang_offsets[1:])
        for a, b in slices(offsets):
            yield find_words(raw[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], hashed, IN_WORD), langs[a:b], seeds[a:b]


def _add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


class Summary:
    """A Misra-Gries summary that never loses a key with `threshold` occurrences. Summaries merge by adding their counters."""

    def __init__(self, threshold: int, patience: int = 1_000_000):
        self.threshold, self.patience = threshold, patience
        self.mass = self.subtracted = self.waiting = 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts))
        self.mass += int(counts.sum())
        self.waiting += len(keys)
        if self.waiting > self.patience + self.mass * SPARE // self.threshold:
            self.merge()

    def merge(self) -> None:
        keys, counts = _add_up(*(np.concatenate(x) for x in zip(*self.parts)))
        capacity = self.mass * SPARE // self.threshold + 1
        if len(keys) > capacity:
            cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            if self.subtracted + cut < self.threshold:  # otherwise a frequent key could leave, and the summary stays larger
                self.subtracted += cut
                keys, counts = keys[counts > cut], counts[counts > cut] - cut
        self.parts, self.waiting = [(keys, counts)], 0

    def frequent(self) -> np.ndarray:
        """Every key that can have reached the threshold."""
        if not self.parts:
            return np.zeros(0, np.uint32)
        self.merge()
        keys, counts = self.parts[0]
        return keys[counts + self.subtracted >= self.threshold]


def _packed(numbers: np.ndarray) -> bytes:
    """Numbers below 2^32, compressed: first the lowest byte of each, last the highest, which are mostly 0 in small numbers."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes) -> np.ndarray:
    planes = pa.decompress(packed[8:], decompressed_size=int.from_bytes(packed[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def _hash_counts(part_bits: int, longest: int):
    """(part, keys, counts): how often each phrase hash occurs among some texts of a task, by the hash's first bits.

    Keys ascend and travel as the gaps between them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed, waiting, held = RangeHash(), [], 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(waiting or [np.zeros(0, np.uint64)]), return_counts=True)
            part = (keys >> np.uint64(32)).astype(np.int64)
            at = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(part) else np.zeros(0, np.int64)
            ends = np.append(at[1:], len(part))
            keys, counts = keys.astype(np.uint32), np.minimum(counts, 0xFFFFFFFF).astype(np.uint32)
            gaps = np.diff(keys, prepend=np.uint32(0))
            gaps[at] = keys[at]
            cut = lambda x: pa.array([_packed(x[a:b]) for a, b in zip(at, ends)], pa.binary())
            return pa.record_batch([pa.array(part[at].astype(np.int32)), cut(gaps), cut(counts)], ["part", "keys", "counts"])

        for words, _, seeds in _texts(batches, hashed):
            for _, _, found in phrases(words, seeds, longest, hashed):
                waiting.append(found >> np.uint64(32 - part_bits))
                held += len(found)
            if held > COUNT_AT_ONCE:
                yield counted()
                waiting, held = [], 0
        yield counted()

    return run


def _marked(part_bits: int, threshold: int):
    """Each part's stretch of the filter, from rows in order of their part."""
    bits = FILTER_BITS - part_bits

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stretch(part: int, summary: Summary) -> pa.RecordBatch:
            marks = np.zeros(1 << bits, bool)
            marks[summary.frequent() >> np.uint32(32 - bits)] = True
            return pa.record_batch([pa.array([part], pa.int32()), pa.array([np.packbits(marks).tobytes()], pa.binary())], ["part", "marks"])

        now, summary = None, None
        for batch in batches:
            for part, keys, counts in zip(*(batch[c].to_pylist() for c in ("part", "keys", "counts"))):
                if part != now:
                    if summary:
                        yield stretch(now, summary)
                    now, summary = part, Summary(threshold)
                summary.add(np.cumsum(_unpacked(keys), dtype=np.uint32), _unpacked(counts).astype(np.int64))
        if summary:
            yield stretch(now, summary)

    return run


def _written(words: Words, first: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Phrases as text, their words joined by single spaces."""
    later = np.ones(int(sizes.sum()), np.int64)
    later[np.cumsum(sizes) - sizes] = 0
    word = spread(first, sizes)
    lengths = words.ends[word] - words.starts[word] + later
    raw = words.raw[spread(words.starts[word] - later, lengths)]  # a gap comes before every later word
    raw[raw == 9] = 32
    offsets = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(sizes))]
    return pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(raw)])


def _packet(counts: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, counts.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(counts)
    return sink.getvalue().to_pybytes()


def _exact_counts(shared, part_bits: int, longest: int):
    """(part, counts): packets of (lang, size, phrase, n) for phrases that pass the filter, and the number of words as a phrase of size 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, hashed = np.frombuffer(shared.value, np.uint8), RangeHash()
        none = lambda: (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
        keys, counts, places = none()
        texts, langs, sizes, n_words, held = [], [], [], {}, 0
        names = ["lang", "size", "phrase", "n"]

        def told() -> pa.RecordBatch:
            text = pa.concat_arrays(texts).cast(pa.string())
            by_key = [x.take(pa.array(places)) for x in (pa.array(langs, pa.string()), pa.array(sizes, pa.int32()), text)]
            rows = pa.record_batch([*by_key, pa.array(counts)], names)
            part = (keys >> np.uint64(64 - part_bits)).astype(np.int32) if part_bits else np.zeros(len(keys), np.int32)
            # Sorted phrases share their first words with their neighbours, which compresses well.
            rows = rows.take(pc.sort_indices(pa.table({"part": part, "phrase": rows["phrase"]}), [("part", "ascending"), ("phrase", "ascending")]))
            at = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            packets = [_packet(rows.slice(a, b - a)) for a, b in zip(at.tolist(), [*at[1:].tolist(), len(part)])]
            return pa.record_batch([pa.array(part[at]), pa.array(packets, pa.binary())], ["part", "counts"])

        for words, text_langs, seeds in _texts(batches, hashed):
            for lang, n in zip(text_langs, np.diff(words.offsets).tolist()):
                n_words[lang] = n_words.get(lang, 0) + n
            passed = []
            for size, first, found in phrases(words, seeds, longest, hashed):
                at = (found >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
                ok = (marks[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
                passed.append((found[ok], first[ok], np.full(int(ok.sum()), size)))
            found, first, size = (np.concatenate(x) for x in zip(*passed))
            found, where, n = np.unique(found, return_index=True, return_counts=True)
            at = np.searchsorted(keys, found)
            known = np.zeros(len(found), bool)
            inside = at < len(keys)
            known[inside] = keys[at[inside]] == found[inside]
            counts[at[known]] += n[known]
            new = np.flatnonzero(~known)
            if len(new):
                rows = where[new]
                text = _written(words, first[rows], size[rows])
                of = np.searchsorted(words.offsets, first[rows], "right") - 1
                keys, counts = np.insert(keys, at[new], found[new]), np.insert(counts, at[new], n[new])
                places = np.insert(places, at[new], len(langs) + np.arange(len(new)))
                texts.append(text)
                langs += [text_langs[i] for i in of.tolist()]
                sizes += size[rows].tolist()
                held += text.nbytes
            if len(keys) > MOST_KEPT or held > MOST_KEPT_BYTES:
                yield told()
                keys, counts, places = none()
                texts, langs, sizes, held = [], [], [], 0
        if texts:
            yield told()
        totals = pa.record_batch([pa.array(list(n_words), pa.string()), pa.array([0] * len(n_words), pa.int32()), pa.array([None] * len(n_words), pa.string()), pa.array(list(n_words.values()), pa.int64())], names)
        yield pa.record_batch([pa.array([0], pa.int32()), pa.array([_packet(totals)], pa.binary())], ["part", "counts"])

    return run


def _added_up(threshold: int):
    """(lang, size, phrase, n) of phrases with enough occurrences, from packets in order of their part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merged(tables: list[pa.Table]) -> pa.Table:
            sums = pa.concat_tables(tables).group_by(["lang", "size", "phrase"], use_threads=False).aggregate([("n", "sum")])
            return sums.select(["lang", "size", "phrase", "n_sum"]).rename_columns(["lang", "size", "phrase", "n"])

        def enough(tables: list[pa.Table]) -> list[pa.RecordBatch]:
            sums = merged(tables)
            return sums.filter((pc.field("size") == 0) | (pc.field("n") >= threshold)).to_batches()

        now, waiting, held = None, [], 0
        for batch in batches:
            for part, packet in zip(batch["part"].to_pylist(), batch["counts"]):
                if part != now:
                    if waiting:
                        yield from enough(waiting)
                    now, waiting, held = part, [], 0
                waiting.append(pa.ipc.open_stream(packet.as_buffer()).read_all())
                held += waiting[-1].num_rows
                if held > MOST_KEPT + 2 * waiting[0].num_rows:
                    waiting = [merged(waiting)]
                    held = waiting[0].num_rows
        if waiting:
            yield from enough(waiting)

    return run


def frequent_phrases(documents: DataFrame, longest: int = LONGEST, threshold: int = 30, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, size, phrase, n): exact counts of all phrases with at least `threshold` occurrences; size 0 counts all words."""
    spark = documents.sparkSession
    texts = short_batches(documents.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").alias("text")).where("text is not null"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    part_bits = min(FILTER_BITS - 3, ceil(log2(max(tasks, size / PART_BYTES, 1))))
    counted = texts.mapInArrow(_hash_counts(part_bits, longest), "part int, keys binary, counts binary")
    by_part = lambda rows: rows.repartition(min(1 << part_bits, max(tasks, ceil(size / PART_BYTES))), "part").sortWithinPartitions("part")
    marks = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    width = len(marks) >> part_bits
    for row in by_part(counted).mapInArrow(_marked(part_bits, threshold), "part int, marks binary").toLocalIterator():  # as many bytes as the filter has
        marks[row.part * width : (row.part + 1) * width] = np.frombuffer(row.marks, np.uint8)
    shared = spark.sparkContext.broadcast(marks.tobytes())
    exact = texts.mapInArrow(_exact_counts(shared, part_bits, longest), "part int, counts binary")
    found = Tables(spark, "phrases").save(by_part(exact).mapInArrow(_added_up(threshold), "lang string, size int, phrase string, n bigint"))
    shared.unpersist()
    return found


def collocations(documents: DataFrame, longest: int = LONGEST, threshold: int = 30, covered: int = 80, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """(lang, phrase, a, l, r, n, score) of phrases of 2 to `longest` words with a >= `threshold` occurrences.

    A cut splits a phrase into two parts with l and r occurrences; it scores floor(2000000 a / (l + r)), and the
    phrase takes its lowest-scoring cut, the first among equals. n counts the language's words. A phrase goes if a
    longer one that holds it makes up `covered` percent of its occurrences.
    """
    found = frequent_phrases(documents, longest, threshold, lang_col, text_col)
    counts = found.where("size > 0").select("lang", "phrase", "size", F.col("n").alias("a"))
    words = counts.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    cuts = words.select("lang", "phrase", "a", "size", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    for side, n in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.where(F.col("size") < longest).select("lang", F.col("phrase").alias(side), F.col("a").alias(n)), ["lang", side])
    score = F.expr("CAST(2000000 AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0)) DIV (CAST(l AS DECIMAL(19, 0)) + r)")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("a").alias("a"))

    held = F.expr("flatten(transform(sequence(2, size - 1), n -> transform(sequence(1, size - n + 1), i -> array_join(slice(words, i, n), ' '))))")
    longer = words.where("size > 2").select("lang", "a", F.explode(held).alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    apart = F.expr(f"longer IS NULL OR CAST(100 AS DECIMAL(19, 0)) * longer < CAST({int(covered)} AS DECIMAL(19, 0)) * a")
    scored = scored.join(longer, ["lang", "phrase"], "left").where(apart)
    totals = found.where("size = 0").select("lang", "n")  # one row per language
    return scored.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def best_collocations(found: DataFrame, k: int = 2000) -> DataFrame:
    """Each language's k best by score, then occurrences, then text."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= k).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
