"""A daily rollup of member events per device and brand.

Each run aggregates the event log of the days it is given to one row per
(dt, userid, brand_cd), a null brand counting as its own value, and replaces
exactly those day partitions of the rollup table. Running a day again gives
the same table, and summing the rollup over the days of any window gives that
window's per-device, per-brand event counts and dwell without rescanning the
view log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.functions.dates import span_params, window_days
from brand_affinity.operators import extract
from brand_affinity.sources.sinks import replace_day_partitions
from brand_affinity.sources.tables import SourceTables


def day_rollup(tables: SourceTables, params: JobParams, days: list[str]) -> DataFrame:
    """(dt, userid, brand_cd, events, dwell) for the given filing days."""
    events = extract.member_brand_events(tables, params).where(F.col("dt").isin(days))
    return events.groupBy("dt", "userid", "brand_cd").agg(
        F.count(F.lit(1)).alias("events"),
        F.coalesce(F.sum("staytime"), F.lit(0.0)).alias("dwell"),
    )


def run_days(
    spark: SparkSession, tables: SourceTables, params: JobParams, days: list[str] | None, path: str
) -> DataFrame:
    days = days or window_days(params.target_date, params.days)
    span = span_params(params, days)  # the event log is read over the span of the requested days only
    # A row without events for each day, so that days that have lost all their views are replaced too.
    marks = spark.createDataFrame([(d,) for d in days], "dt string").selectExpr(
        "dt", "cast(null as string) AS userid", "cast(null as string) AS brand_cd", "0L AS events", "0.0D AS dwell"
    )
    replace_day_partitions(day_rollup(tables, span, days).unionByName(marks), path)
    return read_rollup(spark, path)


def read_rollup(spark: SparkSession, path: str) -> DataFrame:
    schema = "userid string, brand_cd string, events bigint, dwell double, dt string"
    df = spark.read.schema(schema).parquet(path)
    return df.where("events > 0").select(F.col("dt").cast("string").alias("dt"), "userid", "brand_cd", "events", "dwell")


def window_totals(rollup: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per (userid, brand_cd): events and dwell summed over a window of days."""
    return (
        rollup.where(F.col("dt").between(first_day, last_day))
        .groupBy("userid", "brand_cd")
        .agg(F.sum("events").alias("events"), F.sum("dwell").alias("dwell"))
    )
