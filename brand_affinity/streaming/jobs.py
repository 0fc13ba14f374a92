"""Named streaming jobs over a folder of tables.

Each job reads the folder's view log as a stream and runs until every file
present has been processed (an available-now trigger), then returns the
resulting table. Output and progress live in `output_root` (default: a new
folder under the session's checkpoint folder). Running a job again with the
same folders resumes from the recorded progress, so a restart after a stop
neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.functions.dates import utc_date
from brand_affinity.operators import ratings, sessions
from brand_affinity.operators.extract import EVENT_COLUMNS
from brand_affinity.session import run_folder
from brand_affinity.sources.tables import read_parquet_tables
from brand_affinity.streaming.events import (
    append_events,
    current_totals,
    stream_events,
    update_totals,
    view_stream,
)


def _events(spark, source_dir, params, views):
    p = params or JobParams.default()
    tables = read_parquet_tables(spark, source_dir)
    views = views if views is not None else view_stream(spark, source_dir)
    return stream_events(views, tables, p.max_broadcast_rows)


def _root(spark, output_root, label):
    return output_root or run_folder(spark, label)


def stream_member_brand_events(
    spark: SparkSession, source_dir: str, params=None, output_root: str | None = None, views=None
) -> DataFrame:
    root = _root(spark, output_root, "stream-events")
    query = append_events(_events(spark, source_dir, params, views).select(*EVENT_COLUMNS), f"{root}/events", f"{root}/progress")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/events")


def stream_view_sessions(
    spark: SparkSession, source_dir: str, gap_minutes: int = 30, output_root: str | None = None, views=None
) -> DataFrame:
    """The same visits as the batch job gives, from views that arrive in any order and any batches.

    The stream stores each view exactly once; visits are formed on read, so a view may arrive however late.
    """
    root = _root(spark, output_root, "stream-sessions")
    views = views if views is not None else view_stream(spark, source_dir)
    append_events(views.select("pcid", "view_ts", "itemid", "staytime"), f"{root}/views", f"{root}/progress").awaitTermination()
    return sessions.view_sessions(spark.read.parquet(f"{root}/views"), gap_minutes)


def _totals_job(spark, totals, root, keys, schema) -> DataFrame:
    query = update_totals(totals, f"{root}/totals", f"{root}/progress", keys)
    query.awaitTermination()
    return current_totals(spark, f"{root}/totals", schema)


def _sum_dwell(col: str = "staytime"):
    return F.coalesce(F.sum(col), F.lit(0.0))


def stream_user_brand_dwell(
    spark: SparkSession, source_dir: str, params=None, output_root: str | None = None, views=None
) -> DataFrame:
    events = _events(spark, source_dir, params, views).where(F.col("brand_cd").isNotNull())
    totals = events.groupBy("userid", "brand_cd").agg(
        F.count(F.lit(1)).alias("events"), _sum_dwell().alias("dwell")
    )
    root = _root(spark, output_root, "stream-user-brand")
    return _totals_job(
        spark, totals, root, ["userid", "brand_cd"],
        "userid string, brand_cd string, events bigint, dwell double",
    )


def stream_daily_brand_dwell(
    spark: SparkSession, source_dir: str, params=None, output_root: str | None = None, views=None
) -> DataFrame:
    """Daily totals per brand; state is kept per (day, brand, device) so that
    distinct devices stay exact, and the day totals are summed on read."""
    events = _events(spark, source_dir, params, views).where(F.col("brand_cd").isNotNull())
    totals = events.groupBy("dt", "brand_cd", "userid").agg(
        F.count(F.lit(1)).alias("events"), _sum_dwell().alias("dwell")
    )
    root = _root(spark, output_root, "stream-daily-brand")
    per_device = _totals_job(
        spark, totals, root, ["dt", "brand_cd", "userid"],
        "dt string, brand_cd string, userid string, events bigint, dwell double",
    )
    return per_device.groupBy("dt", "brand_cd").agg(
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("devices"),
        F.sum("dwell").alias("dwell"),
    )


def stream_event_day_dwell(
    spark: SparkSession, source_dir: str, params=None, output_root: str | None = None, views=None
) -> DataFrame:
    events = _events(spark, source_dir, params, views).where(
        F.col("brand_cd").isNotNull() & F.col("view_ts").isNotNull()
    )
    totals = events.groupBy(utc_date("view_ts").alias("view_day"), "brand_cd").agg(
        F.count(F.lit(1)).alias("events"), _sum_dwell().alias("dwell")
    )
    root = _root(spark, output_root, "stream-event-day")
    return _totals_job(
        spark, totals, root, ["view_day", "brand_cd"],
        "view_day date, brand_cd string, events bigint, dwell double",
    )


def stream_dwell_shares(
    spark: SparkSession, source_dir: str, params=None, output_root: str | None = None, views=None
) -> DataFrame:
    """Per (device, brand) totals, null brand included, kept by the stream;
    shares are taken on read so every arriving view updates its device."""
    events = _events(spark, source_dir, params, views)
    totals = events.groupBy("userid", "brand_cd").agg(
        F.count(F.lit(1)).alias("events"), F.sum("staytime").alias("dwell")
    )
    root = _root(spark, output_root, "stream-shares")
    edges = _totals_job(
        spark, totals, root, ["userid", "brand_cd"],
        "userid string, brand_cd string, events bigint, dwell double",
    )
    return ratings.dwell_share(edges)
