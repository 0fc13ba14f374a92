"""Jobs over source tables that change or are stored in other ways; all rows are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.operators import nmf, profiles, pruning, ranking
from brand_affinity.plans import jobs
from brand_affinity.streaming import jobs as stream_jobs

PARAMS = JobParams(target_date="2026-12-31", days=200, min_brand_events=1, min_user_events=1, n_epochs=2)
TABLES = {
    "user_pcid_map": ("pcid string, userid bigint", [("d1", 1), ("d2", 2), ("d3", 2)]),
    "vip_user_info": ("cust_no bigint, ec_cust_grd_cd string", [(1, "GLD"), (2, "SLV")]),
    "product": ("prd_id bigint, brd_id bigint, deal_flag string", [(10, 100, "N"), (11, 101, "N"), (12, 102, "N")]),
    "dealteminfo": ("brd_id bigint, cate1 string", [(102, "5230118")]),
}
VIEWS = [("20261001", "d1", 10, 30.0), ("20261001", "d1", 11, 10.0), ("20261002", "d2", 10, 5.0), ("20261003", "d3", 12, 8.0), ("20261003", "d2", 12, 1.0)]


def write_views(spark, folder, rows, partitioned=False):
    views = spark.createDataFrame([(*r, dt.datetime(2026, 10, 1)) for r in rows], "dt string, pcid string, itemid bigint, staytime double, view_ts timestamp")
    writer = views.repartition(3).write.mode("overwrite")
    (writer.partitionBy("dt") if partitioned else writer).parquet(f"{folder}/user_item_view.parquet")


@pytest.fixture
def shop(spark, tmp_path):
    for name, (schema, rows) in TABLES.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    write_views(spark, tmp_path, VIEWS)
    return str(tmp_path)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.mark.parametrize("layout", ["file", "folder", "by day"])
def test_streams_read_the_whole_log(spark, shop, tmp_path, layout):
    if layout == "by day":
        write_views(spark, shop, VIEWS, partitioned=True)
    if layout == "file":
        path = tmp_path / "single"
        spark.read.parquet(f"{shop}/user_item_view.parquet").coalesce(1).write.parquet(str(path))
        shop = str(tmp_path / "files")
        (tmp_path / "files").mkdir()
        next(path.glob("*.parquet")).rename(tmp_path / "files" / "user_item_view.parquet")
        for name in TABLES:
            (tmp_path / "files" / f"{name}.parquet").symlink_to(tmp_path / f"{name}.parquet")
    events = [("20261001", "d1", "100", 30.0), ("20261001", "d1", "101", 10.0), ("20261002", "d2", "100", 5.0), ("20261003", "d2", "102", 1.0), ("20261003", "d3", "102", 8.0)]
    assert rows(stream_jobs.stream_member_brand_events(spark, shop)) == events
    assert rows(jobs.member_brand_events(spark, shop, PARAMS)) == events
    assert rows(stream_jobs.stream_user_brand_dwell(spark, shop)) == [(u, b, 1, s) for _, u, b, s in sorted(events, key=lambda e: e[1:3])]
    assert rows(stream_jobs.stream_daily_brand_dwell(spark, shop)) == [("20261001", "100", 1, 1, 30.0), ("20261001", "101", 1, 1, 10.0), ("20261002", "100", 1, 1, 5.0), ("20261003", "102", 2, 2, 9.0)]
    assert rows(stream_jobs.stream_event_day_dwell(spark, shop)) == [(dt.date(2026, 10, 1), "100", 2, 35.0), (dt.date(2026, 10, 1), "101", 1, 10.0), (dt.date(2026, 10, 1), "102", 2, 9.0)]
    shares = {(r[0], r[1]): r[2] for r in rows(stream_jobs.stream_dwell_shares(spark, shop))}
    assert shares == pytest.approx({("d1", "100"): 0.75, ("d1", "101"): 0.25, ("d2", "100"): 5 / 6, ("d2", "102"): 1 / 6, ("d3", "102"): 1.0})


def test_published_lists_and_reports_follow_the_tables(spark, shop, tmp_path):
    publish = lambda: {r.userid for r in jobs.brand_preference(spark, shop, PARAMS, table="follows", location_root=f"{tmp_path}/out").collect()}
    assert publish() == {"d1", "d2", "d3"} == {r.userid for r in jobs.user_dwell(spark, shop, PARAMS).collect()}
    write_views(spark, shop, VIEWS[:3])
    assert publish() == {"d1", "d2"} == {r.userid for r in jobs.user_dwell(spark, shop, PARAMS).collect()}


def test_rollup_clears_days_without_views(spark, shop, tmp_path):
    path = f"{tmp_path}/rollup"
    roll = lambda days=None: {r.dt for r in jobs.device_brand_day_rollup(spark, shop, PARAMS, days, path).collect()}
    assert roll() == {"20261001", "20261002", "20261003"}
    write_views(spark, shop, VIEWS[:2])
    assert roll(["20261003"]) == {"20261001", "20261002"}


def test_quality_report_counts_each_kind_of_dirt(spark):
    ts = dt.datetime(2026, 10, 1, 12)
    views = [("20261001", "\t ", 10, 1.0, ts), ("20261001", "d", None, None, ts), ("20261001", "d", 99, 0.0, None), ("20261001", "d", 99, -1.0, ts), ("20261002", "d", 10, float("nan"), ts), ("20261002", "d", 10, float("nan"), ts)]
    got = profiles.view_quality_report(
        spark.createDataFrame(views, "dt string, pcid string, itemid bigint, staytime double, view_ts timestamp"), spark.createDataFrame([("10",)], "prd_id string")
    )
    assert rows(got) == [("20261001", 4, 1, 1, 2, 1, 1, 1, 0, 0), ("20261002", 2, 0, 0, 0, 2, 0, 0, 1, 2)]


def test_audit_counts_unexposed_devices_only(spark):
    ranked = spark.createDataFrame(
        [("u", 1, "A", False, True), ("u", 2, "R", True, True), ("e", 1, "R", True, False), ("e", 2, "A", False, False)], "userid string, rank int, brand_cd string, restricted boolean, unexposed boolean"
    )
    assert rows(ranking.restricted_brand_audit(ranked, spark.createDataFrame([("R",), ("S",)], "brd_id string"))) == [("R", 1), ("S", 0)]


def test_holdout_scores_only_what_the_model_knows(spark):
    model = nmf.FactorModel(spark.createDataFrame([("u", [0.5])], "userid string, p array<double>"), spark.createDataFrame([("A", [1.0]), ("B", [4.0])], "brand_cd string, q array<double>"), 1, True)
    rated = spark.createDataFrame([("u", "A", 0.7, "test"), ("u", "B", 0.6, "test"), ("new", "A", 0.1, "test")], "userid string, brand_cd string, staytime_ratio double, split string")
    got = {r.split: r for r in nmf.holdout_error(rated, model).collect()}
    assert (got["test"].ratings, got["test"].scored, got["test"].mae, got["test"].rmse) == (3, 2, pytest.approx(0.3), pytest.approx(0.1**0.5))
    assert tuple(got["train"]) == ("train", 0, 0, None, None)


def test_numbers_have_no_gaps(spark):
    ids = spark.range(500).select(F.concat(F.lit("id"), "id").alias("id")).repartition(7)
    assert sorted(r.id_ix for r in nmf.numbered(ids).collect()) == list(range(500))


def test_estimates_of_small_counts_are_exact(spark):
    edges = spark.createDataFrame([(f"u{i}", f"b{i % 30}" if i % 9 else None, 2) for i in range(90)], "userid string, brand_cd string, events bigint")
    r = pruning.approx_interaction_stats(edges).first()
    assert (r.users, r.brands, r.events) == (90, 31, 180) and r.density == pytest.approx(100 * 180 / (90 * 31))
    assert {r.devices for r in profiles.approx_device_reach(edges).collect()} == {2, 3}
