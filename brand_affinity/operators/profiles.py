"""Reports on the event log and the raw view log.

All are grouped aggregates with map-side partial aggregation; distinct counts
are exact unless the name says approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.functions.columns import nan_to_null, sum_or_zero
from brand_affinity.functions.dates import utc_date

HLL_LG_K = 14


def brand_reach(events: DataFrame) -> DataFrame:
    """Per non-null brand: events, devices, dwell and zero-dwell events."""
    return (
        events.where(F.col("brand_cd").isNotNull())
        .groupBy("brand_cd")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("userid").alias("devices"),
            sum_or_zero("staytime").alias("dwell"),
            F.count(F.when(F.col("staytime") == 0, 1)).alias("zero_dwell"),
        )
    )


def daily_brand_dwell(events: DataFrame) -> DataFrame:
    """Per filing day and non-null brand: events, devices and dwell."""
    return (
        events.where(F.col("brand_cd").isNotNull())
        .groupBy("dt", "brand_cd")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("userid").alias("devices"),
            sum_or_zero("staytime").alias("dwell"),
        )
    )


def device_activity_profile(events: DataFrame) -> DataFrame:
    """Per device: events, branded events, brands, dwell, first/last day, days."""
    return events.groupBy("userid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count("brand_cd").alias("branded"),
        F.count_distinct("brand_cd").alias("brands"),
        sum_or_zero("staytime").alias("dwell"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("days"),
    )


def view_quality_report(views: DataFrame, products: DataFrame) -> DataFrame:
    """Per filing day of the raw view log: counts of dirty rows.

    Repeats are rows minus distinct rows of the day over all five columns,
    with nulls equal; they come from one grouping of identical rows, whose
    partial aggregation collapses retries before the shuffle. Only counts per
    day and item are compared with the catalog, never single views.
    """
    stay, n = F.col("staytime"), F.col("n")
    per_row = views.groupBy("dt", "pcid", "itemid", "staytime", "view_ts").agg(F.count(F.lit(1)).alias("n"))
    count = lambda condition: F.sum(F.when(condition, n).otherwise(0))
    filed_late = F.col("view_ts").isNotNull() & (F.date_format(utc_date("view_ts"), "yyyyMMdd") < F.col("dt"))
    days = per_row.groupBy("dt").agg(
        F.sum(n).alias("rows"),
        count(F.col("pcid").isNull() | F.col("pcid").rlike(r"(?U)^\s*$")).alias("null_device"),
        count(F.col("itemid").isNull()).alias("null_item"),
        count(nan_to_null(stay).isNull()).alias("missing_dwell"),
        count(stay == 0).alias("zero_dwell"),
        count(stay < 0).alias("negative_dwell"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeats"),
        count(filed_late).alias("late"),
    )
    per_item = views.where("itemid is not null").groupBy("dt", F.col("itemid").cast("string").alias("prd_id")).agg(F.count(F.lit(1)).alias("n"))
    unknown = per_item.join(products.select("prd_id").distinct(), "prd_id", "left_anti").groupBy("dt").agg(F.sum("n").alias("unknown_item"))
    columns = ("rows", "null_device", "null_item", "unknown_item", "missing_dwell", "zero_dwell", "negative_dwell", "repeats", "late")
    return days.join(unknown, "dt", "left").select("dt", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in columns])


def approx_device_reach(events: DataFrame) -> DataFrame:
    """Per non-null brand: distinct devices estimated with a HyperLogLog sketch.

    The sketch keeps exact coupon lists for small sets, so small counts come
    out exact; large ones lie within about 1% (one standard error at lg K 14).
    """
    return (
        events.where(F.col("brand_cd").isNotNull())
        .groupBy("brand_cd")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("userid", HLL_LG_K)).alias("devices"))
        .select("brand_cd", F.greatest(F.col("devices"), F.lit(1)).cast("long").alias("devices"))
    )


def frequent_brands(edges: DataFrame, min_brand_events: int) -> DataFrame:
    """Brands with at least `min_brand_events` member events, with their count.

    The count is an exact grouped sum over the reduced edges: Spark combines
    it map-side, so it shuffles one partial count per brand and task and its
    error bound is zero.
    """
    return (
        edges.where(F.col("brand_cd").isNotNull())
        .groupBy("brand_cd")
        .agg(F.sum("events").cast("long").alias("est_events"))
        .where(F.col("est_events") >= min_brand_events)
    )
