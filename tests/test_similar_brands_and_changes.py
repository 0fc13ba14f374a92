"""Similar brands against a plain calculation, and changes between lists (made-up ids)."""

from math import sqrt

import numpy as np
import pytest

from brand_affinity import JobParams
from brand_affinity.operators import ranking, similarity
from brand_affinity.plans import jobs

RATINGS = "userid string, brand_cd string, staytime_ratio double"


def test_two_brands_with_one_common_device(spark):
    ratings = spark.createDataFrame([("u1", "A", 0.6), ("u1", "B", 0.4), ("u2", "A", 1.0), ("u3", "C", 1.0)], RATINGS)
    rows = sorted(map(tuple, similarity.similar_brands(ratings, 10).collect()))
    assert rows == [("A", 1, "B", 0.514, 1), ("B", 1, "A", 0.514, 1)]
    assert similarity.similar_brands(ratings.where("false"), 10).count() == 0


@pytest.mark.parametrize("at_a_time", [7, 1_000_000])
def test_similar_brands_equal_a_plain_calculation(spark, monkeypatch, at_a_time):
    monkeypatch.setattr(similarity, "PAIRS_AT_A_TIME", at_a_time)
    r = np.random.default_rng(3)
    shares = {(f"u{u}", f"b{b}"): float(r.random()) + 0.01 for u in range(30) for b in range(12) if u == 0 or r.random() < 0.2}
    brands, users = sorted({b for _, b in shares}), sorted({u for u, _ in shares})
    norm = {b: sqrt(sum(shares.get((u, b), 0) ** 2 for u in users)) for b in brands}
    want = []
    for a in brands:
        found = []
        for b in brands:
            common = [u for u in users if (u, a) in shares and (u, b) in shares]
            if a != b and common:
                found.append((-round(sum(shares[u, a] * shares[u, b] for u in common) / norm[a] / norm[b], 3), b, len(common)))
        want += [(a, i + 1, b, -s, n) for i, (s, b, n) in enumerate(sorted(found)[:4])]
    ratings = spark.createDataFrame([(u, b, s) for (u, b), s in shares.items()], RATINGS)
    assert sorted(map(tuple, similarity.similar_brands(ratings, 4).collect())) == want


def test_changes_turn_the_old_lists_into_the_new(spark):
    schema = "userid string, brands array<string>"
    old = spark.createDataFrame([("same", ["A", "B"]), ("moved", ["A", "B", "C"]), ("gone", ["A"]), ("emptied", ["B"])], schema)
    new = spark.createDataFrame([("same", ["A", "B"]), ("moved", ["B", "A", "D"]), ("new", ["C"]), ("emptied", [])], schema)
    assert sorted(map(tuple, ranking.list_changes(old, new).collect()), key=lambda r: r[:2]) == [
        ("emptied", "B", "removed", 1, None),
        ("gone", "A", "removed", 1, None),
        ("moved", "A", "moved", 1, 2),
        ("moved", "B", "moved", 2, 1),
        ("moved", "C", "removed", 3, None),
        ("moved", "D", "added", None, 3),
        ("new", "C", "added", None, 1),
    ]


def test_jobs_on_the_sample_tables(spark, sf0001):
    params = JobParams.default().with_(n_epochs=2)
    ratings = jobs.brand_ratings(spark, sf0001, params)
    rows = jobs.similar_brands(spark, sf0001, params).collect()
    assert rows and {r.brand_cd for r in rows} <= {r.brand_cd for r in ratings.select("brand_cd").distinct().collect()}
    changes = jobs.brand_preference_changes(spark, sf0001, params, earlier_date="2026-12-01").collect()
    assert changes and len({(r.userid, r.brand_cd) for r in changes}) == len(changes)
    assert not jobs.brand_preference_changes(spark, sf0001, params, earlier_date=params.target_date).collect()
