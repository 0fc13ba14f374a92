"""Products to show beside each brand of a device's list.

A device gets the brand's most viewed products that it has not viewed itself.
If it has viewed v of them, its best m new ones are among the brand's first
v + m, so each entry of a list meets only that many products, never the
whole brand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.operators.extract import product_brand_lists, product_brand_map
from brand_affinity.operators.joins import dimension_join
from brand_affinity.session import checkpoint


def ranked_products(viewed: DataFrame, products: DataFrame) -> DataFrame:
    """brand_cd, place, prd_cd, devices: each brand's viewed products, those of most devices first, ties to the smaller code.

    `viewed` has one row per device and product (userid, itemid).
    """
    counted = viewed.groupBy(F.col("itemid").alias("prd_cd")).agg(F.count(F.lit(1)).alias("devices"))
    order = Window.partitionBy("brand_cd").orderBy(F.desc("devices"), "prd_cd")
    pairs = product_brand_map(products).where(F.col("brand_cd").isNotNull())
    return pairs.join(counted, "prd_cd").select("brand_cd", F.row_number().over(order).alias("place"), "prd_cd", "devices")


def list_products(lists: DataFrame, viewed: DataFrame, products: DataFrame, m: int, max_broadcast_rows: int) -> DataFrame:
    """userid, brand_cd, rank, position, prd_cd, devices: up to m products for each brand of each list (userid, brands)."""
    place_key = F.concat_ws("|", "place", "brand_cd").alias("place_key")
    ranked = checkpoint(ranked_products(viewed, products).select(place_key, "prd_cd", "devices"))
    branded = dimension_join(viewed, product_brand_lists(products), "itemid", max_broadcast_rows=max_broadcast_rows)
    known = branded.select("userid", F.explode("brands.brand_cd").alias("brand_cd")).groupBy("userid", "brand_cd").agg(F.count(F.lit(1)).alias("known"))
    entries = lists.select("userid", F.posexplode("brands").alias("position", "brand_cd")).join(known, ["userid", "brand_cd"], "left")
    places = F.explode(F.sequence(F.lit(1), F.coalesce("known", F.lit(0)).cast("int") + m)).alias("place")
    wanted = entries.select("userid", "brand_cd", (F.col("position") + 1).alias("position"), places).select("*", place_key)
    found = dimension_join(wanted, ranked, "place_key", max_broadcast_rows=max_broadcast_rows)
    new = found.join(viewed.withColumnRenamed("itemid", "prd_cd"), ["userid", "prd_cd"], "left_anti")
    best = Window.partitionBy("userid", "brand_cd").orderBy("place")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= m).select("userid", "brand_cd", "rank", "position", "prd_cd", "devices")
