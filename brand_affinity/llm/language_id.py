"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

Features are runs of one to three characters of the lower-cased text, hashed into
a fixed number of buckets; digits, signs and spaces all count as a gap. Document
frequencies come from every labelled document. The model itself is fitted to a
bounded sample of them: about `per_language` different texts of each language, and
about `in_all` altogether, chosen by a hash of the text. So neither copies nor the
way in which rows lie in partitions change the model. The features are computed
where the texts lie, and only they go to the task that fits.

The fit is follow-the-regularised-leader with elastic-net penalties, which leaves
most weights at zero; only the others are kept. A fifth of the sample is held back
to calibrate the temperature of the predicted probabilities.

Predictions read the whole text and nothing else. A text that is null or has no
letter is `und` with score 0, as is every text if nothing was labelled. Equally
probable languages go to the first in alphabetical order. A column that is already
named like the result is replaced.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.llm.tables import short_batches
from brand_affinity.llm.text_arrays import slices, spread, text_buffers

BUCKETS = 1 << 15
PER_LANGUAGE = 1500
IN_ALL = 20_000
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    """Weights other than zero, in order of their bucket: those of bucket b lie from `starts[b]` to `starts[b + 1]`."""

    languages: list[str]
    starts: np.ndarray
    of: np.ndarray  # each weight's language
    weights: np.ndarray
    idf: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, used: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The score of each language for a text with features `x` in the buckets `used`."""
        n = self.starts[used + 1] - self.starts[used]
        at = spread(self.starts[used], n)
        return np.bincount(self.of[at], self.weights[at] * np.repeat(x, n), len(self.languages)) + self.bias


@cache
def _letters() -> np.ndarray:
    """For every code point the lower-case letter it stands for, or 0."""
    out = np.zeros(0x110000, np.uint32)
    for i in (*range(0xD800), *range(0xE000, 0x110000)):
        c = chr(i)
        if c.isalpha():
            out[i] = ord(c.lower()[0])
    return out


def _grams(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each n-gram, three for every character; offsets of the texts in characters; letters of each text)."""
    points = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)
    starts = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])[offsets]
    c = _letters()[np.minimum(points, 0x10FFFF)]
    padded = np.concatenate([np.zeros(2, np.uint32), c])
    if len(c):
        edges = starts[:-1][starts[:-1] < len(c)]
    a, b = padded[1:-1].copy(), padded[:-2].copy()
    if len(c):  # n-grams end at the start of their text
        a[edges] = b[edges] = 0
        b[edges[edges + 1 < len(c)] + 1] = 0
    one = c * np.uint32(0x9E3779B1)
    two = (one ^ a) * np.uint32(0x85EBCA6B) + np.uint32(1)
    three = (two ^ b) * np.uint32(0xC2B2AE35) + np.uint32(2)
    shift = np.uint32(32 - 15)
    buckets = np.stack([one >> shift, two >> shift, three >> shift], axis=1)
    letters = np.diff(np.concatenate([[0], np.cumsum(c > 0)])[starts])
    return buckets, starts, letters


def _counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """For each text its number of n-grams in each bucket, and its number of letters."""
    raw, offsets = text_buffers(texts)
    for i, j in slices(offsets):
        buckets, starts, letters = _grams(raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i])
        for a, b, n in zip(starts[:-1].tolist(), starts[1:].tolist(), letters.tolist()):
            yield np.bincount(buckets[a:b].ravel(), minlength=BUCKETS), n


def document_frequencies(documents: DataFrame, text_col: str) -> DataFrame:
    """(bucket, n): in how many documents each bucket occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for counts, _ in _counts(batch.column(0)):
                total += counts > 0
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(total[used])], ["bucket", "n"])

    return documents.select(text_col).mapInArrow(run, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def _features(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    used = np.flatnonzero(counts)
    x = (1 + np.log(counts[used])) * idf[used]
    return used.astype(np.int32), (x / max(float(np.sqrt(x @ x)), 1e-12)).astype(np.float32)


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit_leader(rows: list[tuple[np.ndarray, np.ndarray, int]], n_classes: int, alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.01, epochs: int = 3) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, class and value of every weight that is not zero, in order; bias of each class).

    Follow-the-regularised-leader with per-coordinate rates; l1 and l2 are its
    penalties. It holds state only for buckets that occur in `rows`.
    """
    met = np.zeros(BUCKETS, bool)
    for used, _, _ in rows:
        met[used] = True
    buckets = np.flatnonzero(met)
    place = np.cumsum(met) - 1
    z, n = np.zeros((2, len(buckets) + 1, n_classes), np.float32)

    def weights(at) -> np.ndarray:
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0) / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(rows)):
            used, x, label = rows[k]
            at, x = np.append(place[used], len(buckets)), np.append(x, np.float32(1))
            w = weights(at)
            p = _softmax(x @ w)
            p[label] -= 1
            g = x[:, None] * p
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    row, of = np.nonzero(np.abs(z[:-1]) > l1)
    value = -np.sign(z[row, of]) * (np.abs(z[row, of]) - l1) / ((beta + np.sqrt(n[row, of])) / alpha + l2)
    return buckets[row], of, value, weights(-1)


def calibrate(logits: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that gives held-back labels the highest likelihood."""
    if not len(labels):
        return 1.0
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(labels)), labels] + 1e-12).mean()
    return float(min(np.geomspace(0.02, 5, 120), key=loss))


def _train(rows: list[tuple[np.ndarray, np.ndarray, int]], languages: list[str], idf: np.ndarray) -> LanguageModel:
    fitted, held = [r for k, r in enumerate(rows) if k % 5], rows[::5]
    bucket, of, weights, bias = fit_leader(fitted or rows, len(languages))
    model = LanguageModel(languages, np.searchsorted(bucket, np.arange(BUCKETS + 1)), of.astype(np.int32), weights, idf, bias)
    logits = np.array([model.logits(used, x) for used, x, _ in held]).reshape(-1, len(languages))
    model.temperature = calibrate(logits, np.array([label for _, _, label in held], int))
    return model


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = PER_LANGUAGE, in_all: int = IN_ALL) -> LanguageModel:
    """A model of all languages in `lang_col`. Rows without text or language teach nothing."""
    spark = short_batches(labelled).sparkSession
    labelled = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text is not null and lang is not null")
    keyed = labelled.withColumn("key", F.xxhash64("text"))
    sizes = keyed.groupBy("lang").agg(F.count("*").alias("rows"), F.approx_count_distinct("key").alias("texts")).collect()
    if not sizes:
        nothing = np.zeros(0)
        return LanguageModel([], np.zeros(BUCKETS + 1, int), nothing, nothing, np.ones(BUCKETS), nothing)
    languages, total = sorted(r["lang"] for r in sizes), sum(r["rows"] for r in sizes)
    frequency = np.zeros(BUCKETS)
    for r in document_frequencies(labelled, "text").toLocalIterator():
        frequency[r["bucket"]] = r["n"]
    idf = np.log((1 + total) / (1 + frequency)) + 1

    most = min(per_language, max(1, in_all // len(languages)))
    label = {lang: k for k, lang in enumerate(languages)}
    # From Arrow, since a list of rows would start further Python workers on every executor.
    shares = spark.createDataFrame(
        pa.table({"lang": [r["lang"] for r in sizes], "label": pa.array([label[r["lang"]] for r in sizes], pa.int32()), "share": [min(1.0, most / max(1, r["texts"])) for r in sizes]})
    )
    some = keyed.join(F.broadcast(shares), "lang").where(F.col("key") / 2.0**64 + 0.5 <= F.col("share"))
    some = some.select("key", "label", "text").dropDuplicates(["key", "label"])

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, (counts, letters) in enumerate(_counts(batch.column(2))):
                if letters:
                    used, x = _features(counts, idf)
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(k, 1), batch.column(1).slice(k, 1), pa.array([used.tobytes()]), pa.array([x.tobytes()])], ["key", "label", "used", "x"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for batch in batches:
            for label, used, x in zip(*(batch.column(k).to_pylist() for k in (1, 2, 3))):
                rows.append((np.frombuffer(used, np.int32), np.frombuffer(x, np.float32), label))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(_train(rows, languages, idf))])], ["model"])

    found = some.mapInArrow(features, "key bigint, label int, used binary, x binary")
    return pickle.loads(found.repartition(1).sortWithinPartitions("key", "label").mapInArrow(train, "model binary").first()["model"])


def predict(documents: DataFrame, model: LanguageModel, text_col: str = "text", into: str = "language") -> DataFrame:
    """`documents` with a column of struct(lang, score), the most probable language and its calibrated probability."""
    shared = short_batches(documents).sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        m = shared.value
        for texts in parts:
            names, scores = [], []
            for counts, letters in _counts(texts):
                if letters and m.languages:
                    p = _softmax(m.logits(*_features(counts, m.idf)) / m.temperature)
                    k = int(p.argmax())
                    names.append(m.languages[k])
                    scores.append(float(p[k]))
                else:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    # Declared non-deterministic so that a filter on the result doesn't run it a second time.
    return documents.withColumn(into, best.asNondeterministic()(F.col(text_col)))
