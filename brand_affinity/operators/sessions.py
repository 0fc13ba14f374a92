"""Visits: a device's views, cut wherever `gap` passes without one.

A device can hold a tenth of all views, so no step sorts all views of a device. They are
first cut within each day, after one shuffle by device and day. A stretch that neither starts
nor ends near midnight is a whole visit; only the others, at most two per device and day
unless the gap is many hours, are then put in order to join those that go on past midnight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.functions.columns import dwell


def _starts(rows: DataFrame, keys: list[str], start: str, end: str, gap: int, name: str) -> DataFrame:
    """`rows` with the start of the stretch each belongs to; a new one starts `gap` microseconds after the last `end`."""
    order = Window.partitionBy(*keys).orderBy(start)
    before = F.lag(end).over(order)
    first = F.when(before.isNull() | (F.col(start) - before >= gap), F.col(start))
    return rows.withColumn("_first", first).withColumn(name, F.max("_first").over(order)).drop("_first")


def view_sessions(views: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """pcid, session_start, session_end, views, items, dwell: one row per visit.

    Views without a device or time are left out; repeats count as views. items counts distinct products.
    """
    gap, day = gap_minutes * 60_000_000, 86_400_000_000
    rows = views.where(F.col("pcid").isNotNull() & F.col("view_ts").isNotNull()).select(
        F.col("pcid").cast("string").alias("pcid"), F.unix_micros(F.col("view_ts").cast("timestamp")).alias("at"), "itemid", dwell("staytime").alias("staytime")
    )
    # Whole visits and parts read the same columns and rows of `days`, so that Spark shuffles the views once for both.
    days = rows.withColumn("day", F.floor(F.col("at") / day)).where("day IS NOT NULL")
    cut = _starts(days, ["pcid", "day"], "at", "at", gap, "stretch")
    stretches = cut.groupBy("pcid", "day", "stretch").agg(
        F.max("at").alias("last"), F.count(F.lit(1)).alias("n"), F.sum("staytime").alias("dwell"), F.collect_set("itemid").alias("products")
    )
    midnight = F.col("day") * day
    near_midnight = (F.col("stretch") - midnight < gap) | (midnight + day - F.col("last") < gap)
    whole = stretches.where(~near_midnight).select(F.col("pcid").alias("device"), F.col("stretch").alias("start"), "last", "n", F.size("products").cast("long").alias("items"), "dwell")
    parts = _starts(stretches.where(near_midnight), ["pcid"], "stretch", "last", gap, "start")
    # The products of a long visit are too many for one row: they are told apart as rows, the first of which has the sums.
    products = parts.select("pcid", "start", F.posexplode_outer("products").alias("place", "itemid"), "last", "n", "dwell")
    once = [F.when(F.coalesce("place", F.lit(0)) == 0, F.col(c)).alias(c) for c in ("last", "n", "dwell")]
    joined = products.select("pcid", "start", "itemid", *once).groupBy("pcid", "start", "itemid").agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.sum("dwell").alias("dwell"))
    joined = joined.groupBy("pcid", "start").agg(F.max("last").alias("last"), F.sum("n").alias("n"), F.count("itemid").alias("items"), F.sum("dwell").alias("dwell"))
    return whole.unionByName(joined.withColumnRenamed("pcid", "device")).select(
        F.col("device").alias("pcid"), F.timestamp_micros("start").alias("session_start"), F.timestamp_micros("last").alias("session_end"),
        F.col("n").alias("views"), "items", F.coalesce("dwell", F.lit(0.0)).alias("dwell"),
    )
