"""Cleaning the view log: made-up views by hand, and the laws that tie it to the quality report."""

from collections import Counter
from datetime import datetime

from pyspark.sql import functions as F

from brand_affinity.operators.cleaning import judged_views
from brand_affinity.plans import jobs


def test_every_reason_by_hand(spark):
    at, nan = datetime(2026, 9, 1), float("nan")
    rows = [
        ("d", "a", 1, nan, at), ("d", "a", 1, nan, at), ("d", "a", 1, nan, at), ("d", "-", 1, None, None), ("d", " ", 2, -1.0, at), ("d", None, None, 0.0, at), ("d", None, None, 0.0, at),
    ]
    views = spark.createDataFrame(rows, "dt string, pcid string, itemid bigint, staytime double, view_ts timestamp")
    products = spark.createDataFrame([("1",), ("1",), (None,)], "prd_id string")
    found = Counter((r.pcid, tuple(r.reasons)) for r in judged_views(views, products, 100).collect())
    assert found == {
        ("a", ()): 1, ("a", ("repeats",)): 2, ("-", ()): 1, (" ", ("null_device", "unknown_item", "negative_dwell")): 1,
        (None, ("null_device", "null_item")): 1, (None, ("null_device", "null_item", "repeats")): 1,
    }


def test_output_and_quarantine_hold_the_log_and_agree_with_the_report(spark, sf0001, tmp_path):
    names = {"table": "clean_test", "quarantine": "quarantine_test", "location_root": str(tmp_path)}
    rows = lambda df: Counter(str(tuple(r)) for r in df.collect())
    columns = ["dt", "pcid", "itemid", "staytime", "view_ts"]
    clean, bad = rows(jobs.clean_view_log(spark, sf0001, **names)), rows(spark.table("quarantine_test"))
    views = spark.read.parquet(f"{sf0001}/user_item_view.parquet").select(columns)
    assert clean + rows(spark.table("quarantine_test").select(columns)) == rows(views)
    found = Counter({(r.dt, r.reason): r["count"] for r in spark.table("quarantine_test").select("dt", F.explode("reasons").alias("reason")).groupBy("dt", "reason").count().collect()})
    report = jobs.view_quality_report(spark, sf0001).collect()
    assert found == Counter({(r.dt, c): r[c] for r in report for c in ("null_device", "null_item", "unknown_item", "negative_dwell", "repeats") if r[c]})
    assert rows(jobs.clean_view_log(spark, sf0001, **names)) == clean and rows(spark.table("quarantine_test")) == bad
