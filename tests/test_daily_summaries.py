"""Dwell quantiles and shared devices from stored daily summaries against exact counts of the events."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from brand_affinity import JobParams
from brand_affinity.plans import jobs, summaries

WINDOW = JobParams.default().with_(target_date="2026-12-31", days=60)


def assert_within_bounds(found, events):
    values = defaultdict(list)
    for r in events.where("brand_cd is not null and staytime is not null").collect():
        values[r.brand_cd].append(r.staytime)
    rows = {r.brand_cd: r for r in found.collect()}
    assert rows.keys() == values.keys() and rows
    for brand, r in rows.items():
        v, n = np.sort(values[brand]), len(values[brand])
        assert r.events == n and v[0] <= r.p50 <= r.p90 <= r.p99 <= v[-1]
        for q, x in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert np.searchsorted(v, x) <= (q + 0.02) * n and np.searchsorted(v, x, "right") >= (q - 0.02) * n


def test_any_window_is_answered_from_stored_days(spark, sf0001, tmp_path):
    path = str(tmp_path / "summaries")
    assert_within_bounds(jobs.brand_dwell_quantiles(spark, sf0001, WINDOW, summary_path=path), jobs.member_brand_events(spark, sf0001, WINDOW))
    part = WINDOW.with_(target_date="2026-12-10", days=13)
    found = jobs.brand_dwell_quantiles(spark, sf0001, part, days=[], summary_path=path)
    assert not any("user_item_view" in f for f in found.inputFiles())
    assert_within_bounds(found, jobs.member_brand_events(spark, sf0001, part))
    again = jobs.brand_dwell_quantiles(spark, sf0001, WINDOW, days=["20261210", "20261211"], summary_path=path)
    assert_within_bounds(again, jobs.member_brand_events(spark, sf0001, WINDOW))


def test_many_values_and_merged_days(spark):
    r = np.random.default_rng(1)
    rows = [(f"202601{i % 28 + 1:02d}", "A", float(x)) for i, x in enumerate(r.exponential(60, 40_000))] + [("20260101", "B", None), ("20260101", None, 3.0), ("20260102", "C", -1.0)]  # made-up dwell times
    events = spark.createDataFrame(rows, "dt string, brand_cd string, staytime double")
    days = summaries.dwell_sketches(events)
    assert {(x.brand_cd, x.events) for x in days.where("dt = '20260102'").collect()} == {("A", 1429), ("C", 1)}
    folder = jobs._stored(spark, f"made-up-{r.integers(1 << 60)}", "summaries")
    days.write.partitionBy("dt").parquet(folder)
    assert_within_bounds(summaries.dwell_quantiles(spark, folder, "20260101", "20260131"), events)


def exact_overlap(events):
    devices = defaultdict(set)
    for r in events.where("brand_cd is not null").select("brand_cd", "userid").distinct().collect():
        devices[r.brand_cd].add(r.userid)
    return {(a, b): (len(x & y), len(x | y)) for a, x in devices.items() for b, y in devices.items() if a < b and x & y}


def test_few_devices_are_counted_exactly(spark, sf0001, tmp_path):
    path = str(tmp_path / "summaries")
    found = jobs.brand_overlap(spark, sf0001, WINDOW, summary_path=path)
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == exact_overlap(jobs.member_brand_events(spark, sf0001, WINDOW))
    part = WINDOW.with_(target_date="2026-12-10", days=13)
    found = jobs.brand_overlap(spark, sf0001, part, days=[], summary_path=path)
    assert not any("user_item_view" in f for f in found.inputFiles())
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found.collect()} == exact_overlap(jobs.member_brand_events(spark, sf0001, part))


def test_many_devices_are_estimated(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(summaries, "SAMPLE", 4096)
    # Made-up devices: A has 40000, B every second of them and 10000 more, C 50 of A's, D none of the others'.
    rows = spark.range(50_000).selectExpr("id", "explode(array(if(id < 40000, 'A', null), if(id % 2 = 0 or id >= 40000, 'B', null), if(id < 50, 'C', null))) AS brand_cd")
    rows = rows.unionByName(spark.range(60_000, 60_009).selectExpr("id", "'D' AS brand_cd"))
    events = rows.selectExpr("concat('2026010', 1 + id % 7) AS dt", "cast(id AS string) AS userid", "brand_cd", "1.0D AS staytime")
    events = events.unionByName(events.withColumn("dt", F.lit("20260108")))  # each device on two days
    summaries.device_samples(events).write.partitionBy("dt").parquet(str(tmp_path / "stored"))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in summaries.shared_devices(spark, str(tmp_path / "stored"), "20260101", "20260131").collect()}
    want = exact_overlap(events)
    assert found.keys() <= want.keys() and ("A", "B") in found
    for pair, (common, either) in found.items():
        assert common <= either and all(abs(x - y) <= 0.04 * want[pair][1] for x, y in zip((common, either), want[pair]))
