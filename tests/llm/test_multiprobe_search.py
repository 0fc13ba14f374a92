"""Multiprobe search against a full comparison (made-up vectors)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from brand_affinity.llm import multiprobe_search
from brand_affinity.llm.multiprobe_search import nearest, visits

SCHEMA = "vec_id bigint, embedding array<double>, score string"


def full(rows, k, every=5):
    """Every query's k best ids by brute force."""
    valid = [(i, np.array(v)) for i, v in rows if i is not None and v is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    out = {}
    for q, a in valid:
        if q % every == 0:
            scores = out.setdefault(q, {})
            for i, b in valid:
                if i != q:
                    n = max(len(a), len(b))
                    s = float((np.pad(a, (0, n - len(a))) * np.pad(b, (0, n - len(b)))).sum())
                    scores[i] = max(s, scores.get(i, -np.inf))
    return {q: sorted((-s, i) for i, s in scores.items())[:k] for q, scores in out.items()}


def by_query(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(out[r.query_id])
    return out


def search(spark, rows, **options):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], SCHEMA)
    return by_query(nearest(vectors, F.col("vec_id") % 5 == 0, **options))


@pytest.mark.parametrize("cell_rows", [8192, 50])
def test_finds_nearly_all_neighbours(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(multiprobe_search, "CELL_ROWS", cell_rows)
    r = np.random.default_rng(4)
    centres = r.normal(size=(20, 16))
    rows = [(i, ((centres[i % 20] + 0.3 * r.normal(size=16)) * r.uniform(0.5, 2)).tolist()) for i in range(1500)]
    want, found = full(rows, 10), search(spark, rows, k=10)
    assert want.keys() == found.keys() and all(len(f) == 10 for f in found.values())
    hits = sum(len({i for _, i in want[q]} & {i for _, i in found[q]}) for q in want)
    assert hits >= 0.9 * 10 * len(want)
    vectors = dict(rows)
    for q, matches in found.items():
        assert matches == sorted(matches)
        assert np.allclose([-s for s, _ in matches], [np.dot(vectors[q], vectors[i]) for _, i in matches])


def test_few_vectors_repeats_and_odd_rows(spark):
    rows = [(i, [1.0, 0.5]) for i in range(0, 12)] + [(5, [2.0, 2.0]), (5, [2.0, 2.0]), (20, [3.0]), (None, [1.0, 1.0]), (25, [0.0, 0.0]), (30, None), (35, [None, 1.0]), (40, [float("inf"), 1.0])]
    assert search(spark, rows, k=30) == full(rows, 30)
    assert search(spark, rows, k=3) == full(rows, 3)


def test_no_queries_and_no_vectors(spark):
    assert search(spark, [], k=3) == {}
    assert search(spark, [(1, [1.0])], k=3) == {}
    assert search(spark, [(5, [1.0])], k=3) == {}


def test_visits_start_at_home_and_cross_near_borders_first():
    order = visits(3, 100)
    assert order[0].sum() == 0 and order[1].tolist() == [1, 0, 0, 0, 0, 0]
    assert len(order) == 27 == len({tuple(o) for o in order.tolist()})
    assert not any(o[j] and o[5 - j] for o in order.tolist() for j in range(3))
