"""Ranking, suppression and output formatting over ranked rows.

Ranked rows come from `scoring.rank_brands`: userid, rank, brand_cd, score
(rounded), observed, restricted and unexposed. Suppression happens after the
cut: restricted brands leave the lists of unexposed devices, nothing moves up
to fill the gap, and a device whose every entry is removed keeps its row
with empty lists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.functions.columns import round_score, score_list_text

def _keep() -> F.Column:
    return ~(F.col("restricted") & F.col("unexposed"))


def round_scores(blended: DataFrame) -> DataFrame:
    """Blended scores rounded to three places, halves to even."""
    return blended.withColumn("score", round_score("score"))


def top_brands(ranked: DataFrame) -> DataFrame:
    return ranked.select("userid", "rank", "brand_cd", "score", "observed")


def suppress_restricted(ranked: DataFrame) -> DataFrame:
    return ranked.where(_keep()).select("userid", "rank", "brand_cd", "score", "observed")


def collect_ranked_lists(ranked: DataFrame) -> DataFrame:
    """One row per device: brands and scores after suppression, in rank order."""
    entry = F.when(_keep(), F.struct("rank", "brand_cd", "score"))
    lists = ranked.groupBy("userid").agg(F.array_sort(F.collect_list(entry)).alias("l"))
    return lists.select(
        "userid",
        F.col("l.brand_cd").cast("array<string>").alias("brands"),
        F.col("l.score").cast("array<double>").alias("scores"),
    )


def format_output(lists: DataFrame) -> DataFrame:
    """userid, brand, score, prdid: the published text columns."""
    return lists.select(
        "userid",
        F.array_join("brands", ",").alias("brand"),
        score_list_text("scores").alias("score"),
        F.lit("").alias("prdid"),
    )


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """What turns the `old` lists into the `new` ones: brands added, removed or moved, with both positions from 1.

    Both have userid and brands. A device that one side lacks has an empty list there.
    """
    placed = lambda lists, name: lists.select("userid", F.posexplode("brands").alias("at", "brand_cd")).select("userid", "brand_cd", (F.col("at") + 1).alias(name))
    both = placed(old, "old_position").join(placed(new, "new_position"), ["userid", "brand_cd"], "full")
    change = F.when(F.col("old_position").isNull(), "added").when(F.col("new_position").isNull(), "removed").otherwise("moved")
    return both.where(~F.col("old_position").eqNullSafe(F.col("new_position"))).select("userid", "brand_cd", change.alias("change"), "old_position", "new_position")


def suppression_report(ranked: DataFrame) -> DataFrame:
    """Per unexposed device that lost an entry: removed and kept counts."""
    return (
        ranked.where("unexposed")
        .groupBy("userid")
        .agg(
            F.sum(F.when(_keep(), 0).otherwise(1)).cast("long").alias("removed"),
            F.sum(F.when(_keep(), 1).otherwise(0)).cast("long").alias("kept"),
        )
        .where(F.col("removed") > 0)
    )


def restricted_brand_audit(ranked: DataFrame, restricted: DataFrame) -> DataFrame:
    """Per restricted brand: unexposed devices whose k best held it before suppression, 0 included."""
    seen = ranked.where(F.col("restricted") & F.col("unexposed")).groupBy("brand_cd").agg(F.count(F.lit(1)).alias("devices"))
    return restricted.select(F.col("brd_id").alias("brand_cd")).join(seen, "brand_cd", "left").select("brand_cd", F.coalesce("devices", F.lit(0)).alias("devices"))


def top_list_sources(ranked: DataFrame) -> DataFrame:
    """Per device: published entries that are observed shares or predictions."""
    return ranked.groupBy("userid").agg(
        F.sum(F.when(_keep() & F.col("observed"), 1).otherwise(0)).cast("long").alias("observed"),
        F.sum(F.when(_keep() & ~F.col("observed"), 1).otherwise(0)).cast("long").alias("predicted"),
        F.sum(F.when(_keep(), 1).otherwise(0)).cast("long").alias("total"),
    )


def recommendation_coverage(ranked: DataFrame) -> DataFrame:
    """Per recommended brand: lists holding it, lists it heads, observed entries."""
    kept = ranked.where(_keep())
    first_rank = F.min("rank").over(Window.partitionBy("userid"))
    with_first = kept.withColumn("_first", F.col("rank") == first_rank)
    return with_first.groupBy("brand_cd").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum(F.col("_first").cast("long")).alias("first"),
        F.sum(F.col("observed").cast("long")).alias("observed"),
    )


def observed_top_lists(ratings: DataFrame, k: int) -> DataFrame:
    """Each device's k best observed shares, rounded, as published text.

    The window is partitioned by device and limited to k rows per device, which
    Spark plans as a group limit before the sort; a device has at most as many
    rows as brands.
    """
    order = Window.partitionBy("userid").orderBy(F.desc("score"), F.asc("brand_cd"))
    ranked = (
        ratings.select("userid", "brand_cd", round_score("staytime_ratio").alias("score"))
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
    )
    lists = ranked.groupBy("userid").agg(F.array_sort(F.collect_list(F.struct("rank", "brand_cd", "score"))).alias("l"))
    return format_output(
        lists.select("userid", F.col("l.brand_cd").alias("brands"), F.col("l.score").alias("scores"))
    )
