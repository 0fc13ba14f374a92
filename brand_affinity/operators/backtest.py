"""Judging brand lists by what their devices view afterwards.

Three sources of suggestions are compared: the brands that a device knew already, those
that the model predicted for it, and, as a baseline, popular brands that it did not know.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.operators.nmf import numbered


def popular_brands(core: DataFrame, ratings: DataFrame) -> DataFrame:
    """place (from 1) and brand_cd: the rated brands, most events first, ties to the smaller id."""
    events = core.join(ratings.select("brand_cd").distinct(), "brand_cd").groupBy("brand_cd").agg(F.sum("events").alias("events"))
    order = numbered(events.select(F.struct((-F.col("events")).alias("fewer"), "brand_cd").alias("id")))
    return order.select((F.col("id_ix") + 1).alias("place"), F.col("id.brand_cd").alias("brand_cd"))


def popular_suggestions(wanted: DataFrame, ratings: DataFrame, popular: DataFrame) -> DataFrame:
    """userid, brand_cd: for each device of `wanted` its first n popular brands without a rating of its own.

    A device with r ratings finds them among the first r + n, so nothing longer is walked through.
    """
    rated = ratings.join(popular, "brand_cd").groupBy("userid").agg(F.collect_list("place").alias("known"))
    places = F.slice(F.array_except(F.sequence(F.lit(1), (F.size("known") + F.col("n")).cast("int")), "known"), 1, F.col("n").cast("int"))
    return wanted.where("n > 0").join(rated, "userid").select("userid", F.explode(places).alias("place")).join(popular, "place").select("userid", "brand_cd")


def backtest(ranked: DataFrame, ratings: DataFrame, core: DataFrame, later: DataFrame) -> DataFrame:
    """source, entries, hits, hit_rate for 'observed', 'predicted' and 'popular', always three rows.

    ranked: userid, brand_cd, observed of each device's list; later: the (userid, brand_cd) pairs viewed afterwards.
    Only rated devices that view a brand later are judged.
    """
    later = later.where("brand_cd is not null").select("userid", "brand_cd").distinct()
    judged = ranked.join(later.select("userid").distinct(), "userid", "left_semi").select("userid", "brand_cd", "observed")
    wanted = judged.groupBy("userid").agg(F.count_if(~F.col("observed")).alias("n"))
    lists = judged.select(F.when(F.col("observed"), "observed").otherwise("predicted").alias("source"), "userid", "brand_cd")
    popular = popular_suggestions(wanted, ratings, popular_brands(core, ratings))
    entries = lists.unionByName(popular.select(F.lit("popular").alias("source"), "userid", "brand_cd"))
    counted = entries.join(later.withColumn("hit", F.lit(1)), ["userid", "brand_cd"], "left").groupBy("source").agg(F.count("*").alias("entries"), F.count("hit").alias("hits"))
    sources = ranked.sparkSession.createDataFrame([("observed",), ("predicted",), ("popular",)], "source string")
    both = sources.join(counted, "source", "left").select("source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("entries", "hits")])
    return both.withColumn("hit_rate", F.try_divide(F.col("hits"), F.col("entries")))
