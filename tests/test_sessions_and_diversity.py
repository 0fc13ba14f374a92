"""Visits and diverse lists against plain loops (made-up views and ids), and on the sample tables."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import numpy as np
import pytest

from brand_affinity import JobParams
from brand_affinity.operators import diversity, exposure, nmf, scoring, sessions
from brand_affinity.plans import jobs
from brand_affinity.streaming import jobs as stream_jobs

VIEWS = "pcid string, itemid bigint, staytime double, view_ts timestamp"


def plain_sessions(rows, gap=timedelta(minutes=30)):
    by_device, out = defaultdict(list), []
    for device, item, stay, at in rows:
        if device is not None and at is not None:
            by_device[device].append((at, item, stay))
    for device, views in by_device.items():
        views.sort(key=lambda v: v[0])
        visit = []
        for view in [*views, None]:
            if visit and (view is None or view[0] - visit[-1][0] >= gap):
                items = {i for _, i, _ in visit if i is not None}
                out.append((device, visit[0][0], visit[-1][0], len(visit), len(items), round(sum(s for _, _, s in visit if s is not None and s == s), 6)))
                visit = []
            visit.append(view)
    return sorted(out)


def rows_of(found):
    utc = lambda t: t.astimezone(timezone.utc).replace(tzinfo=None)
    return sorted((r.pcid, utc(r.session_start), utc(r.session_end), r.views, r.items, round(r.dwell, 6)) for r in found.collect())


def test_visits_equal_a_plain_loop(spark):
    r, start = np.random.default_rng(8), datetime(2026, 9, 30, 20)
    rows = [(["a", "A", "a ", "b", None][r.integers(5)], int(r.integers(5)) if r.random() < 0.8 else None, [1.5, -2.0, None, float("nan"), 0.25][r.integers(5)], start + timedelta(minutes=int(r.integers(5000)))) for _ in range(600)]
    rows += rows[:30] + [("a", 1, 1.0, None)] + [("all night", k, 1.0, start + timedelta(minutes=29 * k)) for k in range(200)]
    rows += [("c", 1, 1.0, start.replace(hour=10) + timedelta(minutes=m)) for m in (0, 29, 58, 88)]
    aware = [(*row[:3], row[3] and row[3].replace(tzinfo=timezone.utc)) for row in rows]
    found = rows_of(sessions.view_sessions(spark.createDataFrame(aware, VIEWS).repartition(5)))
    assert found == plain_sessions(rows)
    assert [f[3] for f in found if f[0] == "c"] == [3, 1] and [f[3] for f in found if f[0] == "all night"] == [200]
    assert sessions.view_sessions(spark.createDataFrame([], VIEWS)).count() == 0


def test_visits_shuffle_the_views_once(spark, tmp_path):
    at = datetime(2026, 9, 30, 23, 50, tzinfo=timezone.utc)
    spark.createDataFrame([("a", 1, 1.0, at), ("a", 2, 1.0, at + timedelta(minutes=20)), ("b", 1, 1.0, at - timedelta(hours=9))], VIEWS).write.parquet(f"{tmp_path}/views")
    found = sessions.view_sessions(spark.read.parquet(f"{tmp_path}/views"))
    assert len(found.collect()) == 2
    plan = found._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


@pytest.mark.parametrize("minutes", [1, 600, 3000])
def test_visits_with_short_and_long_gaps(spark, minutes):
    r, start = np.random.default_rng(3), datetime(2026, 9, 30)
    rows = [(f"d{r.integers(4)}", int(r.integers(9)), 1.0, start + timedelta(seconds=30 * int(r.integers(40000)))) for _ in range(300)]
    rows += [("m", 1, 1.0, start + timedelta(days=1, seconds=s)) for s in (-60, -30, 0, 59, 119)]
    aware = spark.createDataFrame([(*row[:3], row[3].replace(tzinfo=timezone.utc)) for row in rows], VIEWS)
    assert rows_of(sessions.view_sessions(aware, minutes)) == plain_sessions(rows, timedelta(minutes=minutes))


def test_views_are_shuffled_once(spark):
    """Views are the largest table. Later shuffles move stretches near midnight only, so the plan has few that differ."""
    plan = sessions.view_sessions(spark.createDataFrame([("a", 1, 1.0, datetime(2026, 9, 30))], VIEWS))._jdf.queryExecution().executedPlan().toString()
    moved = {line.split("hashpartitioning(")[1].split(", 4)")[0] for line in plan.splitlines() if "Exchange hashpartitioning" in line}
    columns = [[c.split("#")[0] for c in m.split(", ")] for m in moved]
    assert ["pcid", "day"] in columns and all("at" not in c and "stretch" not in c for c in columns)


def test_streamed_views_give_the_same_visits(spark, sf0001, tmp_path):
    views = spark.read.parquet(f"{sf0001}/user_item_view.parquet")
    views.repartition(4, "itemid").write.parquet(str(tmp_path / "user_item_view.parquet"))  # days and devices spread over all files
    stream = stream_jobs.view_stream(spark, str(tmp_path), files_per_batch=1)
    found = rows_of(stream_jobs.stream_view_sessions(spark, str(tmp_path), output_root=str(tmp_path / "out"), views=stream))
    assert found == rows_of(jobs.view_sessions(spark, sf0001))
    assert sum(f[3] for f in found) == views.where("pcid is not null and view_ts is not null").count()


def plain_list(scores, category, k):
    """scores: brand -> thousandths."""
    worth, seen = [], defaultdict(int)
    for brand in sorted(scores, key=lambda b: (-scores[b], b)):
        seen[category.get(brand, brand)] += 1
        worth.append((-Fraction(scores[brand], seen[category.get(brand, brand)]), brand))
    return [brand for _, brand in sorted(worth)[:k]]


@pytest.mark.parametrize("k, block_rows", [(4, 1000), (4, 3), (1, 1000), (50, 1000)])
def test_diverse_lists_equal_a_plain_loop(spark, k, block_rows):
    r = np.random.default_rng(6)
    ratings = nmf.prepare_ratings(spark.createDataFrame([(f"u{u}", f"b{b:02d}", float(r.integers(1, 7)) / 10) for u in range(25) for b in range(12) if r.random() < 0.5], "userid string, brand_cd string, staytime_ratio double"))
    deals = spark.createDataFrame([(f"b{b:02d}", c) for b in range(10) for c in (["x", "y", "x"], ["y", "x"], ["z", None])[b % 3]] + [("b11", None), (None, "x"), ("other", "x")], "brd_id string, cate1 string")
    category = {f"b{b:02d}": "xxz"[b % 3] for b in range(10)}
    restricted = spark.createDataFrame([("b03",)], "brd_id string")
    flagged = exposure.restricted_exposure(ratings, restricted, 1000)
    model = nmf.nmf_fit(ratings, n_factors=2, n_epochs=2)[0]
    devices = scoring.device_rows(flagged, model)
    unexposed = {x.userid for x in exposure.unexposed_users(flagged).collect()}
    scores = defaultdict(dict)
    for x in scoring.score_grid(devices, model, restricted, 1000).collect():
        if not (x.brand_cd == "b03" and x.userid in unexposed):
            scores[x.userid][x.brand_cd] = round(round(x.score, 3) * 1000)
    found = defaultdict(list)
    for x in diversity.diverse_lists(devices, model, restricted, diversity.brand_categories(deals), k, block_rows).orderBy("userid", "rank").collect():
        found[x.userid].append(x.brand_cd)
        assert x.rank == len(found[x.userid]) and x.cate1 == category.get(x.brand_cd) and round(x.score * 1000) == scores[x.userid][x.brand_cd]
    assert unexposed and found == {u: plain_list(s, category, k) for u, s in scores.items()}


def test_diverse_lists_of_the_sample_tables(spark, sf0001):
    params = JobParams.default().with_(n_epochs=2)
    found = jobs.diverse_brand_lists(spark, sf0001, params).collect()
    assert {x.userid for x in found} == {x.userid for x in jobs.brand_ratings(spark, sf0001, params).select("userid").distinct().collect()}
    assert max(x.rank for x in found) == 10
