"""Phrase mining against plain counting (made-up texts)."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from brand_affinity.llm import phrase_mining
from brand_affinity.llm.phrase_mining import Summary, best_collocations, collocations, frequent_phrases

SCHEMA = "doc_id bigint, lang string, text string, n string, phrase string"


def plain(rows, threshold, longest=4, k=2000):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang, text = lang if lang is not None else "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= threshold}
        longer = Counter()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    longer[p[i : i + size]] = max(longer[p[i : i + size]], a)
        rows = []
        for p, a in found.items():
            if 100 * longer[p] < 80 * a:
                score, cut = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), counts[p[:cut]], counts[p[cut:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(rows)[:k])]
    return sorted(out)


def mined(spark, rows, threshold, k=2000):
    documents = spark.createDataFrame([(i, lang, text, "x", "y") for i, (lang, text) in enumerate(rows)], SCHEMA).repartition(3)
    return sorted(map(tuple, best_collocations(collocations(documents, threshold=threshold), k).collect()))


def sentences(n, seed=2):
    r = np.random.default_rng(seed)
    words = ["the", "New", "york", "times", "of", "ça", "naïve word", "a", "b\x00c", "'quoted'", "語", "in"]
    signs = [" ", " ", " ", "  ", "\t", " \t ", ". ", ",", "\n", "\r", "; "]
    for i in range(n):
        text = "".join(words[min(int(r.exponential(3)), 11)] + signs[r.integers(11)] for _ in range(r.integers(0, 60)))
        yield [None, "en", "fr", "und"][i % 4], text + ["New York Times", "", "!"][i % 3]


def test_equals_plain_counting(spark, monkeypatch):
    monkeypatch.setattr(phrase_mining, "COUNT_AT_ONCE", 500)
    monkeypatch.setattr(phrase_mining, "MOST_KEPT", 40)
    rows = [*sentences(300), ("en", None), ("en", ""), ("xx", "..."), ("long", "over and over " * 60_000)]
    assert mined(spark, rows, 12) == plain(rows, 12)
    assert mined(spark, rows, 5, k=7) == plain(rows, 5, k=7)


def test_no_texts(spark):
    assert mined(spark, [], 3) == [] == mined(spark, [("en", None)], 3)


def test_one_sentence_often(spark):
    assert mined(spark, [("en", "Red wine. Red wine")] * 5, 10) == [("en", 1, "red wine", 10, 10, 10, 20, 1_000_000)]


@pytest.mark.parametrize("patience", [10, 500])
def test_summary_keeps_every_frequent_key_in_bounded_space(patience):
    r = np.random.default_rng(patience)
    summary, truth, most = Summary(30, patience), Counter(), 0
    for _ in range(300):
        keys = np.unique(np.concatenate([r.integers(0, 100, 5), r.integers(100, 1 << 32, 200)]).astype(np.uint32))
        counts = r.integers(1, 3, len(keys))
        truth.update(dict(zip(keys.tolist(), counts.tolist())))
        summary.add(keys, counts)
        most = max(most, sum(len(k) for k, _ in summary.parts))
    frequent = {key for key, n in truth.items() if n >= 30}
    assert frequent and frequent <= set(summary.frequent().tolist())
    assert summary.subtracted < 30 and most < len(truth) / 2


def test_every_frequent_phrase_has_its_exact_count(spark):
    documents = spark.createDataFrame([(1, "en", "a b a b a", "", "")] * 2, SCHEMA)
    rows = {r.phrase: r.n for r in frequent_phrases(documents, threshold=4).collect()}
    assert rows == {None: 10, "a": 6, "b": 4, "a b": 4, "b a": 4, "a b a": 4}


def test_a_task_hands_on_packets_not_a_row_for_each_phrase(spark):
    texts = [" ".join(f"w{i}" for i in range(500))] * 3
    marks = spark.sparkContext.broadcast(b"\xff" * (1 << (phrase_mining.FILTER_BITS - 3)))
    batch = pa.record_batch([pa.array(["en"] * 3), pa.array(texts)], ["lang", "text"])
    packets = pa.Table.from_batches(phrase_mining._exact_counts(marks, 2, 4)(iter([batch]))).sort_by("part")
    assert packets.num_rows <= 5
    found = pa.Table.from_batches(phrase_mining._added_up(3)(iter(packets.to_batches())))
    assert found.num_rows == 1 + 500 + 499 + 498 + 497 and sorted(set(found["n"].to_pylist())) == [3, 1500]


def test_counts_travel_in_few_bytes(spark):
    r = np.random.default_rng(4)
    texts = [" ".join(f"word{i}" for i in r.integers(0, 300, 2000)) for _ in range(20)]
    batch = pa.record_batch([pa.array(["en"] * 20), pa.array(texts)], ["lang", "text"])
    hashes = pa.Table.from_batches(phrase_mining._hash_counts(2, 4)(iter([batch])))
    keys = [np.cumsum(phrase_mining._unpacked(k), dtype=np.uint32) for k in hashes["keys"].to_pylist()]
    n = sum(map(len, keys))
    assert n > 90_000 and all((np.diff(k.astype(np.int64)) > 0).all() for k in keys)
    assert sum(phrase_mining._unpacked(c).sum() for c in hashes["counts"].to_pylist()) == 20 * (4 * 2000 - 6)
    assert hashes["keys"].nbytes + hashes["counts"].nbytes < 5 * n  # 8 bytes each as plain numbers
    marks = spark.sparkContext.broadcast(b"\xff" * (1 << (phrase_mining.FILTER_BITS - 3)))
    packets = pa.Table.from_batches(phrase_mining._exact_counts(marks, 2, 4)(iter([batch])))
    assert packets["counts"].nbytes < 12 * n  # a phrase alone has 20 bytes on average
