"""Dwell shares: from event edges to training ratings.

For a device u, tot_stay sums the dwell of all its events, null-brand events
included; for each non-null brand b, stay sums the dwell of (u, b). Null and
NaN dwell are skipped and an empty sum is 0. The share is 0 when stay is 0,
else stay / tot_stay, and null when tot_stay is 0 (possible only with
negative dwell). Training ratings are the positive shares.

All of these work on edges hash-partitioned by device, so the per-device
total is a window inside each partition and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.functions.dates import age_days
from brand_affinity.operators.extract import decayed_dwell

RATING_COLUMNS = ["userid", "brand_cd", "staytime_ratio"]


def user_dwell(edges: DataFrame) -> DataFrame:
    """userid, tot_stay: total dwell of each device over all its events."""
    return edges.groupBy("userid").agg(F.coalesce(F.sum("dwell"), F.lit(0.0)).alias("tot_stay"))


def user_brand_dwell(edges: DataFrame) -> DataFrame:
    """userid, brand_cd, stay: dwell per device and non-null brand."""
    return (
        edges.where(F.col("brand_cd").isNotNull())
        .groupBy("userid", "brand_cd")
        .agg(F.coalesce(F.sum("dwell"), F.lit(0.0)).alias("stay"))
    )


def dwell_share(edges: DataFrame) -> DataFrame:
    """userid, brand_cd, staytime_ratio for every (device, non-null brand)."""
    tot = F.coalesce(F.sum("dwell").over(Window.partitionBy("userid")), F.lit(0.0))
    stay = F.coalesce(F.col("dwell"), F.lit(0.0))
    return (
        edges.withColumn("_tot", tot)
        .where(F.col("brand_cd").isNotNull())
        .select(
            "userid",
            "brand_cd",
            F.when(stay == 0, F.lit(0.0)).otherwise(F.try_divide(stay, F.col("_tot"))).alias("staytime_ratio"),
        )
    )


def positive_ratings(shares: DataFrame) -> DataFrame:
    """The shares above 0: the rows a model trains on."""
    return shares.where(F.col("staytime_ratio") > 0)


def event_age_days(events: DataFrame, target_date: str) -> DataFrame:
    """The event log plus age, whole days from dt to target_date."""
    return events.withColumn("age", age_days("dt", target_date).cast("int"))


def recency_decay(events: DataFrame, target_date: str, base: float) -> DataFrame:
    """The event log with staytime discounted by base^(age + 1), as bigint."""
    return events.withColumn(
        "staytime", decayed_dwell(F.col("staytime"), F.col("dt"), target_date, base)
    )
