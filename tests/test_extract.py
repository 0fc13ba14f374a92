"""Hand-worked cases of the extraction joins; the ids are made up for the test."""

import re

from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.operators import extract
from brand_affinity.sources.tables import SourceTables

PARAMS = JobParams(target_date="2020-03-01", days=2)


def _tables(spark, views, device_map, members, products, deals=None):
    v = spark.createDataFrame(views, "dt string, pcid string, itemid bigint, staytime double, view_ts timestamp")
    dm = spark.createDataFrame(device_map, "pcid string, userid string")
    m = spark.createDataFrame(members, "cust_no string, grade string")
    p = spark.createDataFrame(products, "prd_id string, brd_id string, deal_flag string")
    d = spark.createDataFrame(deals or [], "brd_id string, cate1 string")
    return SourceTables(v, dm, m, p, d)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_window_keeps_days_plus_one(spark):
    t = _tables(
        spark,
        [(d, "d1", 1, 1.0, None) for d in ["20200227", "20200228", "20200229", "20200301", "20200302"]],
        [], [], [],
    )
    kept = extract.date_window_scan(t.views, "2020-03-01", 2)
    assert sorted(r.dt for r in kept.collect()) == ["20200228", "20200229", "20200301"]


def test_joins_multiply_and_keep_null_brands(spark):
    views = [("20200301", d, i, s, None) for d, i, s in [
        ("d1", 1, 10.0), ("d2", 1, 20.0), ("d3", 1, 30.0), ("d4", 1, 40.0),
        ("d1", 2, 5.0), ("d1", 3, 7.0), ("d1", 4, 9.0), ("d1", 9, 1.0)]]
    t = _tables(
        spark,
        views,
        [("d1", "m1"), ("d2", "m1"), ("d2", "m2"), ("d3", "m3")],
        [("m1", "G"), ("m2", "G"), ("m3", None)],
        [("1", "A", "N"), ("1", "A", "N"), ("2", "B", "Y"), ("3", None, "N"), ("4", "B", "N"), ("4", "C", "N")],
    )
    events = extract.member_brand_events(t, PARAMS)
    expected = sorted([
        ("20200301", "d1", "A", 10.0), ("20200301", "d2", "A", 20.0), ("20200301", "d2", "A", 20.0),
        ("20200301", "d1", None, 7.0), ("20200301", "d1", "B", 9.0), ("20200301", "d1", "C", 9.0),
    ], key=lambda r: tuple("" if x is None else str(x) for x in r))
    got = sorted((tuple(r) for r in events.collect()), key=lambda r: tuple("" if x is None else str(x) for x in r))
    assert got == expected
    edges = extract.member_brand_edges(t, PARAMS)
    by_key = {(r.userid, r.brand_cd): (r.events, r.dwell) for r in edges.collect()}
    assert by_key[("d2", "A")] == (2, 40.0)
    assert by_key[("d1", None)] == (1, 7.0)


def test_empty_string_grade_counts_and_nan_dwell_becomes_null(spark):
    t = _tables(
        spark,
        [("20200301", "d1", 1, float("nan"), None)],
        [("d1", "m1")],
        [("m1", "")],
        [("1", "A", "N")],
    )
    rows = extract.member_brand_events(t, PARAMS).collect()
    assert len(rows) == 1 and rows[0].staytime is None


def test_restricted_brands_need_exact_codes(spark):
    t = _tables(spark, [], [], [], [], [("1", "X"), ("2", "X "), ("3", None), (None, "X"), ("1", "Y")])
    assert _rows(extract.restricted_brands(t.deals, ["X"])) == [("1",)]


def test_views_of_other_devices_are_not_shuffled(spark):
    t = _tables(
        spark,
        [("20200301", "d1", 1, 2.0, None), ("20200301", "d1", 2, 3.0, None), ("20200301", "other", 1, 5.0, None)],
        [("d1", "m1"), ("d1", "m2"), ("other", "m3")], [("m1", "G"), ("m2", "G"), ("m3", None)],
        [("1", "A", "N"), ("2", "A", "N"), ("2", None, "N")],
    )
    edges = extract.member_brand_edges(t, PARAMS)
    assert sorted(map(tuple, edges.collect()), key=str) == [("d1", "A", 4, 10.0), ("d1", None, 2, 6.0)]
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(pcid#\d+, itemid", plan)
    for broadcast in (1, 0):  # products, then neither side, too many to broadcast
        assert sorted(map(tuple, extract.member_brand_edges(t, PARAMS.with_(max_broadcast_rows=broadcast)).collect()), key=str) == [("d1", "A", 4, 10.0), ("d1", None, 2, 6.0)]
