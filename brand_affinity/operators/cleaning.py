"""Telling usable views from bad ones, with every reason why a view is bad."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.functions.columns import id_text
from brand_affinity.operators.joins import checked_broadcast

VIEW_COLUMNS = ["dt", "pcid", "itemid", "staytime", "view_ts"]


def judged_views(views: DataFrame, products: DataFrame, max_broadcast_rows: int) -> DataFrame:
    """All views, unchanged, with reasons: an empty array for good ones.

    Reasons are null_device, null_item, unknown_item, negative_dwell and repeats. Of equal rows,
    nulls equal to nulls and NaN to NaN, all but one are repeats. Equal rows are judged once.
    """
    known, _ = checked_broadcast(products.select(F.col("prd_id").alias("_item")).where("_item is not null").distinct(), max_broadcast_rows)
    rows = views.groupBy(*VIEW_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.withColumn("_text", id_text(rows, "itemid")).join(known, F.col("_text") == F.col("_item"), "left")
    reason = lambda name, condition: F.when(condition, name)
    own = [
        reason("null_device", F.col("pcid").isNull() | F.col("pcid").rlike(r"(?U)^\s*$")),
        reason("null_item", F.col("itemid").isNull()),
        reason("unknown_item", F.col("itemid").isNotNull() & F.col("_item").isNull()),
        reason("negative_dwell", F.col("staytime") < 0),
    ]
    copies = rows.select(*VIEW_COLUMNS, F.array(*own).alias("_own"), F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_copy"))
    return copies.select(*VIEW_COLUMNS, F.array_compact(F.array_append("_own", reason("repeats", F.col("_copy") > 1))).alias("reasons"))
