"""Reading the five source tables.

Only the declared columns are selected, so Parquet and ORC scans read nothing
else, and ids become plain decimal text at this boundary: jobs compare ids as
text, so the integer 1000544704 matches the string '1000544704'.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brand_affinity.functions.columns import id_text

# Table names of the shop's catalog.
VIEWS = "user_item_view"
DEVICE_MAP = "user_pcid_map"
MEMBERS = "vip_user_info"
PRODUCTS = "product"
DEALS = "dealteminfo"


@dataclass(frozen=True)
class SourceTables:
    """The job's inputs.

    views: dt, pcid, itemid, staytime, view_ts in their stored types.
    device_map: pcid, userid (text).
    members: cust_no (text), grade.
    products: prd_id (text), brd_id (text), deal_flag.
    deals: brd_id (text), cate1.
    """

    views: DataFrame
    device_map: DataFrame
    members: DataFrame
    products: DataFrame
    deals: DataFrame


def _views(views: DataFrame) -> DataFrame:
    """The view log's columns. A day read from folder names may come as a number, and not every log keeps the time of a view."""
    view_ts = F.col("view_ts") if "view_ts" in views.columns else F.lit(None).cast("timestamp").alias("view_ts")
    return views.select(F.col("dt").cast("string").alias("dt"), "pcid", "itemid", "staytime", view_ts)


def _shape(views, device_map, members, products, deals) -> SourceTables:
    return SourceTables(
        views=_views(views),
        device_map=device_map.select(
            F.col("pcid").cast("string").alias("pcid"),
            id_text(device_map, "userid").alias("userid"),
        ),
        members=members.select(
            id_text(members, "cust_no").alias("cust_no"),
            F.col("ec_cust_grd_cd").cast("string").alias("grade"),
        ),
        products=products.select(
            id_text(products, "prd_id").alias("prd_id"),
            id_text(products, "brd_id").alias("brd_id"),
            F.col("deal_flag").cast("string").alias("deal_flag"),
        ),
        deals=deals.select(
            id_text(deals, "brd_id").alias("brd_id"),
            F.col("cate1").cast("string").alias("cate1"),
        ),
    )


def read_parquet_tables(spark: SparkSession, source_dir: str) -> SourceTables:
    """Read `<source_dir>/<table>.parquet` for each of the five tables."""
    base = source_dir.rstrip("/")

    def read(name: str) -> DataFrame:
        return spark.read.parquet(f"{base}/{name}.parquet")

    return _shape(read(VIEWS), read(DEVICE_MAP), read(MEMBERS), read(PRODUCTS), read(DEALS))


def read_catalog_tables(spark: SparkSession, database: str | None = None) -> SourceTables:
    """Read the five tables from the session catalog, optionally from `database`."""
    prefix = f"{database}." if database else ""

    def read(name: str) -> DataFrame:
        return spark.table(f"{prefix}{name}")

    return _shape(read(VIEWS), read(DEVICE_MAP), read(MEMBERS), read(PRODUCTS), read(DEALS))


def read_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw view log alone, in its stored types but for the day, which is text."""
    return _views(spark.read.parquet(f"{source_dir.rstrip('/')}/{VIEWS}.parquet"))
