"""Streaming jobs: a restarted stream over files that arrive in parts ends
with the same totals as the batch jobs over all days."""

from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.operators import extract, ratings
from brand_affinity.plans import jobs
from brand_affinity.sources.tables import read_parquet_tables
from brand_affinity.streaming import jobs as stream_jobs
from brand_affinity.streaming.events import folder_stream

ALL_DAYS = JobParams(target_date="2026-12-31", days=400)


def _split_views(spark, sf_dir, folder):
    views = spark.read.parquet(f"{sf_dir}/user_item_view.parquet")
    parts = [("20260901", "20261015"), ("20261016", "20261130"), ("20261201", "20261231")]
    for i, (lo, hi) in enumerate(parts):
        views.where(F.col("dt").between(lo, hi)).coalesce(1).write.parquet(f"{folder}/part{i}")
    return views.schema, [f"{folder}/part{i}" for i in range(len(parts))]



def _key(rows):
    return sorted((tuple("" if v is None else str(v) for v in r) for r in rows))


def test_restarted_stream_matches_batch(spark, sf0001, tmp_path):
    schema, parts = _split_views(spark, sf0001, str(tmp_path / "parts"))
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    out = str(tmp_path / "out")
    ev_out = str(tmp_path / "events")

    def run(upto):
        for i in range(upto):
            src = parts[i]
            dst = inbox / f"part{i}.parquet"
            if not dst.exists():
                df = spark.read.parquet(src)
                df.coalesce(1).write.parquet(str(tmp_path / f"stage{i}"))
                staged = next(p for p in (tmp_path / f"stage{i}").iterdir() if p.suffix == ".parquet")
                staged.rename(dst)
        views = folder_stream(spark, str(inbox), schema)
        totals = stream_jobs.stream_user_brand_dwell(spark, sf0001, output_root=out, views=views)
        events = stream_jobs.stream_member_brand_events(
            spark, sf0001, output_root=ev_out, views=folder_stream(spark, str(inbox), schema)
        )
        return totals, events

    run(1)
    totals, events = run(3)
    tables = read_parquet_tables(spark, sf0001)
    batch_events = extract.member_brand_events(tables, ALL_DAYS)
    assert _key(events.collect()) == _key(batch_events.collect())
    batch = batch_events.where(F.col("brand_cd").isNotNull()).groupBy("userid", "brand_cd").agg(
        F.count(F.lit(1)).alias("events"), F.coalesce(F.sum("staytime"), F.lit(0.0)).alias("dwell")
    )
    got = {(r.userid, r.brand_cd): (r.events, round(r.dwell, 6)) for r in totals.collect()}
    want = {(r.userid, r.brand_cd): (r.events, round(r.dwell, 6)) for r in batch.collect()}
    assert got == want
