"""Restricted brands and the devices exposed to them.

A rating is restricted when its brand has a deal in a restricted (infant and
toddler) category. A device is unexposed when none of its training ratings is
restricted; exposure is judged on pruned, positive ratings only. Restricted
brands stay in training; they are only held back from unexposed devices'
published lists.

The restricted set is brand-sized: it is broadcast behind a row-count check
and otherwise joined with a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.operators.joins import checked_broadcast


def restricted_exposure(ratings: DataFrame, restricted: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """The ratings plus restricted: whether the brand is a restricted brand."""
    flags = restricted.select(F.col("brd_id").alias("brand_cd"), F.lit(True).alias("_r")).distinct()
    flags, _ = checked_broadcast(flags, max_broadcast_rows)
    return ratings.join(flags, "brand_cd", "left").select(
        *[c for c in ratings.columns],
        F.coalesce(F.col("_r"), F.lit(False)).alias("restricted"),
    )


def user_exposure(flagged: DataFrame) -> DataFrame:
    """userid and exposed, true when any of its ratings is restricted."""
    return flagged.groupBy("userid").agg(F.bool_or("restricted").alias("exposed"))


def unexposed_users(flagged: DataFrame) -> DataFrame:
    """The rated devices none of whose ratings is restricted."""
    return user_exposure(flagged).where(~F.col("exposed")).select("userid")


def cohort_split(flagged: DataFrame) -> DataFrame:
    """Ratings labelled 'all', plus 'unexposed' or 'exposed' by device."""
    exposed = user_exposure(flagged)
    labelled = flagged.join(exposed, "userid").select(
        F.explode(
            F.array(
                F.lit("all"),
                F.when(F.col("exposed"), F.lit("exposed")).otherwise(F.lit("unexposed")),
            )
        ).alias("cohort"),
        "userid",
        "brand_cd",
        "staytime_ratio",
    )
    return labelled


def exposure_summary(flagged: DataFrame, restricted: DataFrame) -> DataFrame:
    """One row of device and restricted-brand counts, from a single aggregate."""
    rated = flagged.select("userid", "brand_cd", "restricted", F.lit(None).cast("string").alias("rbrand"))
    listed = restricted.select(
        F.lit(None).cast("string").alias("userid"),
        F.lit(None).cast("string").alias("brand_cd"),
        F.lit(None).cast("boolean").alias("restricted"),
        F.col("brd_id").alias("rbrand"),
    )
    agg = rated.unionByName(listed).agg(
        F.count_distinct("userid").alias("rated_users"),
        F.count_distinct(F.when(F.col("restricted"), F.col("userid"))).alias("exposed_users"),
        F.count("rbrand").alias("restricted_brands"),
        F.count_distinct(F.when(F.col("restricted"), F.col("brand_cd"))).alias("rated_restricted_brands"),
    )
    return agg.select(
        F.col("rated_users").cast("long"),
        F.col("exposed_users").cast("long"),
        (F.col("rated_users") - F.col("exposed_users")).cast("long").alias("unexposed_users"),
        F.col("restricted_brands").cast("long"),
        F.col("rated_restricted_brands").cast("long"),
    )
