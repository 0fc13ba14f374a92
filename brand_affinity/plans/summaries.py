"""Daily summaries per brand, from which any span of days is answered.

Each run summarises the member events of the days it is given, one row of bounded size per
(dt, brand_cd), and replaces exactly those day partitions of the summary table. Summaries
merge without losing accuracy, so a question about any days never reads the view log:

* dwell times are kept as KLL quantile sketches;
* devices are kept as the `SAMPLE` smallest of their hashes. The same devices have the same
  hashes on every day and for every brand, so samples tell how many devices two brands share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.functions.dates import span_params, window_days
from brand_affinity.operators import extract
from brand_affinity.operators.similarity import pair_sums
from brand_affinity.sources.sinks import replace_day_partitions
from brand_affinity.sources.tables import SourceTables

#: Keeps the rank error below 0.01 with 99% confidence, for merged sketches too.
SKETCH_K = 400
#: One standard error of a device count is below 0.8% with so many hashes; fewer devices are counted exactly.
SAMPLE = 16_384
DWELL_SCHEMA, DEVICE_SCHEMA = "brand_cd string, events bigint, dwell binary, dt string", "brand_cd string, hashes array<bigint>, dt string"


def dwell_sketches(events: DataFrame) -> DataFrame:
    """(dt, brand_cd, events, dwell): number and sketch of the dwell times that are not null."""
    known = events.where(F.col("brand_cd").isNotNull() & F.col("staytime").isNotNull())
    return known.groupBy("dt", "brand_cd").agg(F.count(F.lit(1)).alias("events"), F.kll_sketch_agg_double("staytime", SKETCH_K).alias("dwell"))


def _smallest(rows: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy("hash")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n)


def device_samples(events: DataFrame) -> DataFrame:
    """(dt, brand_cd, hashes): the smallest hashes of the day's devices, one more than `SAMPLE` at most."""
    devices = events.where("brand_cd is not null").select("dt", "brand_cd", F.xxhash64("userid").alias("hash")).distinct()
    return _smallest(devices, ["dt", "brand_cd"], SAMPLE + 1).groupBy("dt", "brand_cd").agg(F.collect_list("hash").alias("hashes"))


def run_days(spark: SparkSession, tables: SourceTables, params: JobParams, days: list[str] | None, path: str, summarise: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the summaries of `days` (default: every day of the window) in the table at `path`."""
    days = days or window_days(params.target_date, params.days)
    events = extract.member_brand_events(tables, span_params(params, days)).where(F.col("dt").isin(days))
    # An empty row for each day, so that days that have lost all their views are replaced too.
    marks = spark.createDataFrame([(d,) for d in days], "dt string")
    replace_day_partitions(summarise(events).unionByName(marks, allowMissingColumns=True), path)


def dwell_quantiles(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """brand_cd, events, p50, p90, p99 over the stored days from `first_day` to `last_day`."""
    stored = spark.read.schema(DWELL_SCHEMA).parquet(path).where(F.col("dt").between(first_day, last_day) & (F.col("events") > 0))
    merged = stored.groupBy("brand_cd").agg(F.sum("events").alias("events"), F.kll_merge_agg_double("dwell").alias("dwell"))
    quantile = lambda q: F.kll_sketch_get_quantile_double("dwell", F.lit(q)).alias(f"p{q * 100:.0f}")
    return merged.select("brand_cd", "events", quantile(0.5), quantile(0.9), quantile(0.99))


def shared_devices(spark: SparkSession, path: str, first_day: str, last_day: str) -> DataFrame:
    """brand_a, brand_b, common_devices, any_devices of all pairs that share a device in the stored days.

    A brand's sample holds all its devices with a hash below its bound, so a pair's common hashes
    are a sample of its common devices below the smaller bound.
    """
    stored = spark.read.schema(DEVICE_SCHEMA).parquet(path).where(F.col("dt").between(first_day, last_day))
    devices = _smallest(stored.select("brand_cd", F.explode("hashes").alias("hash")).distinct(), ["brand_cd"], SAMPLE + 1)
    share = (F.max("hash").cast("double") + 2.0**63) / 2.0**64  # of all hashes that lie below the bound
    full = F.count(F.lit(1)) > SAMPLE
    brands = devices.groupBy("brand_cd").agg(F.when(full, share).otherwise(1.0).alias("share"), F.when(full, SAMPLE).otherwise(F.count(F.lit(1))).alias("n"))
    inside = devices.where(F.col("place") <= SAMPLE).groupBy("hash").agg(F.collect_list("brand_cd").alias("brands")).where(F.size("brands") > 1)
    pairs = inside.select("brands", F.transform("brands", lambda b: F.lit(1.0)).alias("shares")).mapInPandas(pair_sums, "a string, b string, product double, devices bigint")
    pairs = pairs.groupBy(F.least("a", "b").alias("brand_a"), F.greatest("a", "b").alias("brand_b")).agg(F.sum("devices").alias("common"))
    for side in ("a", "b"):
        pairs = pairs.join(brands.select(F.col("brand_cd").alias(f"brand_{side}"), F.col("share").alias(f"share_{side}"), F.col("n").alias(f"n_{side}")), f"brand_{side}")
    common = F.col("common") / F.least("share_a", "share_b")
    either = F.col("n_a") / F.col("share_a") + F.col("n_b") / F.col("share_b") - common
    return pairs.select("brand_a", "brand_b", F.round(F.least(common, either)).cast("bigint").alias("common_devices"), F.round(F.greatest(common, either)).cast("bigint").alias("any_devices"))
