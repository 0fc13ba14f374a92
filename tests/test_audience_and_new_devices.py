"""Audiences, new devices and the backtest: plain loops on made-up ids, and the sample tables."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest

from brand_affinity import JobParams
from brand_affinity.operators import audience, backtest, exposure, folding, nmf, scoring
from brand_affinity.operators.extract import EmptyInputError
from brand_affinity.plans import jobs
from brand_affinity.sources import read_catalog_tables

RATINGS = "userid string, brand_cd string, staytime_ratio double"
QUICK = JobParams.default().with_(n_epochs=2)


@pytest.fixture(scope="module")
def rated(spark):
    r = np.random.default_rng(5)
    rows = [(f"u{u:02d}", f"b{b}", round(float(r.random()), 2) + 0.01) for u in range(40) for b in range(8) if r.random() < 0.3 or b == u % 8]
    ratings = nmf.prepare_ratings(spark.createDataFrame(rows, RATINGS))
    restricted = spark.createDataFrame([("b1",), ("b6",), ("b99",)], "brd_id string")
    flagged = exposure.restricted_exposure(ratings, restricted, 1000)
    return ratings, restricted, flagged, nmf.nmf_fit(ratings, n_factors=3, n_epochs=3)[0]


@pytest.mark.parametrize("n, at_once", [(3, 1_000_000), (3, 20), (100, 50)])
def test_audience_equals_a_plain_ranking(spark, rated, monkeypatch, n, at_once):
    _, restricted, flagged, model = rated
    monkeypatch.setattr(audience, "WAITING_ENTRIES", at_once)
    monkeypatch.setattr(audience, "KEPT_ENTRIES", 3 * n)  # three blocks of brands
    devices = scoring.device_rows(flagged, model)
    unexposed = {r.userid for r in exposure.unexposed_users(flagged).collect()}
    want = []
    cells = [(r.brand_cd, -round(r.score, 3), r.userid, r.observed) for r in scoring.score_grid(devices, model, restricted, 1000).collect()]
    for brand in sorted({c[0] for c in cells}):
        found = sorted(c for c in cells if c[0] == brand and not (brand in ("b1", "b6") and c[2] in unexposed))
        want += [(brand, i + 1, u, -s, o) for i, (_, s, u, o) in enumerate(found[:n])]
    assert unexposed and sorted(map(tuple, audience.brand_audience(devices, model, flagged, restricted, n, 1000).collect())) == want


def test_waiting_entries_of_a_task_are_numbers(monkeypatch):
    """Millions of entries wait in a task; ids as text would take several times their memory."""
    r, seen, keep = np.random.default_rng(1), [], audience._keep_best
    monkeypatch.setattr(audience, "_keep_best", lambda rows, n: seen.append(rows) or keep(rows, n))
    monkeypatch.setattr(audience, "WAITING_ENTRIES", 10)
    brands = np.array(["A", "B"], dtype=object)
    block = {"brands": brands, "q": np.ones((2, 1)), "restricted": np.zeros(2, dtype=bool), "least": np.full(2, np.nan)}
    devices = pd.DataFrame({"userid": [f"u{i:02d}" for i in range(30)], "p": [[float(p)] for p in r.random(30)], "rated_brands": [[]] * 30, "rated_scores": [[]] * 30, "unexposed": False})
    found = pd.concat(audience._task(SimpleNamespace(value=block), 1, 4)(iter([devices[:10], devices[10:20], devices[20:]])))
    best = sorted(devices["userid"], key=lambda u: (-round(devices["p"][int(u[1:])][0], 3), u))[:4]
    assert [list(found["userid"][found["brand_cd"] == b]) for b in brands] == [best, best]
    assert len(seen) > 1 and not any(kind == object for rows in seen for kind in rows.dtypes)


def test_equal_scores_go_to_the_smaller_device(spark):
    ratings = nmf.prepare_ratings(spark.createDataFrame([(u, "A", 1.0) for u in ("é", "z", "a", "Z", "10", "9")], RATINGS))
    none = spark.createDataFrame([("R",)], "brd_id string")
    flagged = exposure.restricted_exposure(ratings, none, 10)
    model = nmf.nmf_fit(ratings, n_factors=2, n_epochs=1)[0]
    found = audience.brand_audience(scoring.device_rows(flagged, model), model, flagged, none, 4, 10)
    assert [r.userid for r in found.orderBy("rank").collect()] == ["10", "9", "Z", "a"]


def test_folding_in_follows_the_training_rule():
    p = folding.fold_in(np.array([0.5]), np.array([[0.5], [0.5]]), np.array([0.6, 0.4]), 1, 0.06)
    assert p == pytest.approx([0.806452], abs=1e-6)
    assert folding.fold_in(np.array([0.5, 0.5]), np.zeros((1, 2)), np.array([0.6]), 3, 0.0).tolist() == [0, 0]


def test_new_devices_do_not_depend_on_each_other(spark, rated):
    _, restricted, _, model = rated
    new = [("n1", "b0", 0.7), ("n1", "b2", 0.3), ("n2", "b1", 1.0), ("n3", "unknown", 1.0), ("u01", "b3", 1.0)]

    def rows(kept):
        flagged = exposure.restricted_exposure(spark.createDataFrame([r for r in new if r[0] in kept], RATINGS), restricted, 10)
        return {r.userid: r for r in folding.new_device_rows(flagged, model, 30, 0.06, 42).collect()}

    every = rows({r[0] for r in new})
    assert every.keys() == {"n1", "n2"} and every["n1"] == rows({"n1"})["n1"]
    assert every["n1"].unexposed and not every["n2"].unexposed
    assert every["n1"].rated_brands == ["b0", "b2"] and len(every["n1"].p) == 3


def test_backtest_by_hand(spark):
    ratings = spark.createDataFrame([("u1", "A", 0.5), ("u1", "C", 0.5), ("u2", "B", 1.0), ("u3", "D", 1.0)], RATINGS)
    core = spark.createDataFrame([("u1", "A", 9), ("u1", "C", 2), ("u2", "B", 5), ("u3", "D", 5), ("u3", None, 50), ("u3", "unrated", 50)], "userid string, brand_cd string, events bigint")
    ranked = spark.createDataFrame([("u1", "A", True), ("u1", "D", False), ("u2", "B", True), ("u2", "A", False), ("u2", "C", False), ("u3", "A", False)], "userid string, brand_cd string, observed boolean")
    later = spark.createDataFrame([("u1", "A"), ("u1", "A"), ("u1", "B"), ("u2", "C"), ("u3", None), ("u9", "A")], "userid string, brand_cd string")
    # Popular: A, B, D, C. u1 gets B (it knows A and C), u2 gets A and D (it knows B); u3 views no brand later.
    found = {r.source: tuple(r)[1:] for r in backtest.backtest(ranked, ratings, core, later).collect()}
    assert found == {"observed": (2, 1, 0.5), "predicted": (3, 1, 1 / 3), "popular": (3, 1, 1 / 3)}
    assert {tuple(r) for r in backtest.backtest(ranked, ratings, core, later.where("false")).collect()} == {(s, 0, 0, None) for s in ("observed", "predicted", "popular")}


@pytest.fixture(scope="module")
def catalog(spark, sf0001):
    """The sample tables under catalog names, without columns that no list needs."""
    spark.sql("CREATE DATABASE IF NOT EXISTS shop")
    dropped = {"user_item_view": ["view_ts"], "user_pcid_map": ["reg_ts"], "vip_user_info": ["upd_ts"], "product": ["prd_nm", "reg_ts"], "dealteminfo": ["deal_id", "deal_nm", "reg_ts"]}
    for name, columns in dropped.items():
        spark.read.parquet(f"{sf0001}/{name}.parquet").drop(*columns).write.mode("overwrite").saveAsTable(f"shop.{name}")
    return read_catalog_tables(spark, "shop")


@pytest.mark.parametrize("name", ["brand_audience", "brand_preference_new_devices", "brand_preference_backtest", "brand_preference_holdout", "restricted_brand_audit", "brand_preference_changes", "similar_brands", "brand_preference_products"])
def test_catalog_tables_give_the_same_rows(spark, sf0001, catalog, name):
    rows = [sorted(str(r) for r in getattr(jobs, name)(spark, source, QUICK.with_(target_date="2026-12-20")).collect()) for source in (sf0001, catalog)]
    assert rows[0] == rows[1] and (rows[0] or name == "brand_preference_changes")


def test_new_devices_of_the_sample_tables(spark, sf0001):
    rated = {r.userid for r in jobs.positive_ratings(spark, sf0001, QUICK).collect()}
    known = {r.userid for r in jobs.brand_ratings(spark, sf0001, QUICK).collect()}
    found = [r.userid for r in jobs.brand_preference_new_devices(spark, sf0001, QUICK).collect()]
    assert found and len(found) == len(set(found)) and set(found) <= rated - known


def test_no_restricted_brand_stops_the_jobs(spark, sf0001):
    for job in (jobs.brand_audience, jobs.brand_preference_new_devices, jobs.brand_preference_products):
        with pytest.raises(EmptyInputError):
            job(spark, sf0001, QUICK.with_(restricted_codes=("0",)))


def test_settings_are_judged_by_the_same_held_back_ratings(spark, sf0001):
    own = (QUICK.n_factors, QUICK.n_epochs, QUICK.reg)
    found = jobs.brand_preference_settings(spark, sf0001, QUICK, settings=((2, 1, 0.5), own, own)).collect()
    test = jobs.brand_preference_holdout(spark, sf0001, QUICK).where("split = 'test'").first()
    assert [r.setting for r in found] == [1, 2, 3] and (found[1].rmse, found[1].mae) == pytest.approx((test.rmse, test.mae), abs=1e-12)
    lowest = min(r.rmse for r in found)
    assert [r.best for r in found].count(True) == 1 and next(r for r in found if r.best).rmse == lowest
