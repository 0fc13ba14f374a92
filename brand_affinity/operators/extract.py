"""Extraction: from the raw tables to the member event log.

The event log has one row per combination of a windowed view, a graded
member link of its device and a brand pair of its regular product; nothing is
deduplicated, so repeated views, repeated links and multi-brand products all
multiply rows, exactly as the job counts them. From the event log onward the
device id is called `userid`: recommendations are made per device.

Two shapes are offered. The row-level log (`member_brand_events`) serves
reports that need single rows. The job itself uses `member_brand_edges`, the
same log reduced to one row per (device, brand) with its event count and
dwell. That reduction is exact for everything the job computes (pruning
counts rows, shares sum dwell), and it is done with map-side partial
aggregation before any shuffle of views, so a device or product that holds a
large share of all views is collapsed before it moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.config import JobParams
from brand_affinity.functions.columns import dwell, id_text
from brand_affinity.functions.dates import age_days, window_bounds
from brand_affinity.operators.joins import checked_broadcast, dimension_join
from brand_affinity.sources.tables import SourceTables

EVENT_COLUMNS = ["dt", "userid", "brand_cd", "staytime"]


class EmptyInputError(RuntimeError):
    """Raised when a stage that must have rows has none; nothing is written."""


def require_rows(df: DataFrame, label: str) -> DataFrame:
    """Stop the job when `df` is empty, before anything is published."""
    if df.isEmpty():
        raise EmptyInputError(f"{label} is empty; the output table is left unchanged")
    return df


def date_window_scan(views: DataFrame, target_date: str, days: int) -> DataFrame:
    """Rows filed under the `days + 1` days ending on `target_date`.

    dt is compared as yyyyMMdd text, so the bounds reach the Parquet reader
    as pushed filters and, on a table partitioned by dt, prune partitions.
    """
    lo, hi = window_bounds(target_date, days)
    return views.where(F.col("dt").between(lo, hi))


def normalize_views(views: DataFrame) -> DataFrame:
    """dt, userid (the device id), itemid as text and staytime without NaN."""
    return views.select(
        F.col("dt"),
        F.col("pcid").cast("string").alias("userid"),
        id_text(views, "itemid").alias("itemid"),
        dwell("staytime").alias("staytime"),
    )


def product_brand_map(products: DataFrame) -> DataFrame:
    """Distinct (prd_cd, brand_cd) text pairs of regular products.

    Only deal_flag exactly 'N' counts; 'n', 'N ' and null do not. A null
    brand forms a pair too.
    """
    return (
        products.where(F.col("deal_flag") == "N")
        .select(F.col("prd_id").alias("prd_cd"), F.col("brd_id").alias("brand_cd"))
        .distinct()
    )


def product_brand_lists(products: DataFrame) -> DataFrame:
    """One row per regular product: itemid and the array of its brand pairs.

    A null brand is kept as a null element. One row per key lets the views
    meet the catalog through `dimension_join`.
    """
    pairs = product_brand_map(products)
    return pairs.groupBy(F.col("prd_cd").alias("itemid")).agg(
        F.collect_list(F.struct(F.col("brand_cd"))).alias("brands")
    )


def member_devices(device_map: DataFrame, members: DataFrame) -> DataFrame:
    """One row per (device link, graded member record) pair: pcid, account.

    A grade is any non-null ec_cust_grd_cd, the empty string included.
    Nothing is deduplicated; a null account matches nothing.
    """
    graded = members.where(F.col("grade").isNotNull()).select(F.col("cust_no").alias("userid"))
    return device_map.join(graded, "userid", "inner").select(
        F.col("pcid"), F.col("userid").alias("account")
    )


def device_links(device_map: DataFrame, members: DataFrame) -> DataFrame:
    """One row per member device: pcid and links, its number of member links.

    Every view of the device is counted `links` times by the job.
    """
    return member_devices(device_map, members).groupBy("pcid").agg(F.count(F.lit(1)).alias("links"))


def multi_account_devices(device_map: DataFrame, members: DataFrame) -> DataFrame:
    """Devices whose views are counted more than once: links >= 2."""
    return (
        member_devices(device_map, members)
        .groupBy("pcid")
        .agg(F.count(F.lit(1)).alias("links"), F.count_distinct("account").alias("accounts"))
        .where(F.col("links") >= 2)
    )


def _windowed(tables: SourceTables, params: JobParams) -> DataFrame:
    return normalize_views(date_window_scan(tables.views, params.target_date, params.days))


def _repeat(col: str) -> F.Column:
    return F.explode(F.array_repeat(F.lit(1), F.col(col).cast("int")))


def member_views(tables: SourceTables, params: JobParams) -> DataFrame:
    """Windowed views of graded members' devices, once per member link."""
    views = _windowed(tables, params).withColumnRenamed("userid", "pcid")
    links = device_links(tables.device_map, tables.members)
    joined = dimension_join(views, links, "pcid", max_broadcast_rows=params.max_broadcast_rows)
    return joined.select(
        "dt", F.col("pcid").alias("userid"), "itemid", "staytime", _repeat("links").alias("_copy")
    ).drop("_copy")


def member_items(tables: SourceTables, params: JobParams) -> DataFrame:
    """Which products each graded member's device viewed in the window: distinct userid, itemid."""
    views = _windowed(tables, params).where(F.col("userid").isNotNull() & F.col("itemid").isNotNull()).select(F.col("userid").alias("pcid"), "itemid")
    links = device_links(tables.device_map, tables.members).select("pcid")
    found = dimension_join(views.distinct(), links, "pcid", "left_semi", max_broadcast_rows=params.max_broadcast_rows, keys_from=views)
    return found.select(F.col("pcid").alias("userid"), "itemid")


def brand_views(tables: SourceTables, params: JobParams) -> DataFrame:
    """Windowed views of any device with the brand of their regular product.

    Views of deal, unknown or unflagged products and views with no itemid are
    dropped; a product with two brands gives two rows with the full dwell.
    """
    views = _windowed(tables, params)
    brands = product_brand_lists(tables.products)
    joined = dimension_join(views, brands, "itemid", max_broadcast_rows=params.max_broadcast_rows)
    return joined.select(
        "dt", "userid", "itemid", F.explode("brands").alias("b"), "staytime"
    ).select("dt", "userid", "itemid", F.col("b.brand_cd").alias("brand_cd"), "staytime")


def member_brand_events(tables: SourceTables, params: JobParams) -> DataFrame:
    """The event log: dt, userid, brand_cd, staytime, one row per view x link x brand."""
    views = _windowed(tables, params).withColumnRenamed("userid", "pcid")
    links = device_links(tables.device_map, tables.members)
    brands = product_brand_lists(tables.products)
    on_members = dimension_join(views, links, "pcid", max_broadcast_rows=params.max_broadcast_rows)
    with_brand = dimension_join(on_members, brands, "itemid", max_broadcast_rows=params.max_broadcast_rows, keys_from=views)
    return with_brand.select(
        "dt",
        F.col("pcid").alias("userid"),
        F.explode("brands").alias("b"),
        "staytime",
        "links",
    ).select(
        "dt", "userid", F.col("b.brand_cd").alias("brand_cd"), "staytime", _repeat("links").alias("_copy")
    ).drop("_copy")


def decayed_dwell(staytime: F.Column, dt: F.Column, target_date: str, base: float) -> F.Column:
    """staytime x base^(age + 1), rounded half to even, as bigint; null stays null."""
    factor = F.pow(F.lit(base), (age_days(dt, target_date) + F.lit(1)).cast("double"))
    return F.rint(staytime * factor).cast("long")


def member_brand_edges(
    tables: SourceTables, params: JobParams, decay: bool = False
) -> DataFrame:
    """The event log reduced to (userid, brand_cd, events, dwell).

    events counts event rows and dwell sums their staytime (null when every
    value was null). A null brand_cd is kept as its own row per device. With
    `decay`, each event's dwell is first discounted by its age (see
    `decayed_dwell`); the discount is applied per view before summing, so
    the result equals decaying the row-level log.
    """
    views = date_window_scan(tables.views, params.target_date, params.days)
    stay = dwell("staytime")
    if decay:
        stay = decayed_dwell(stay, F.col("dt"), params.target_date, params.recency_base).cast("double")
    typed = views.where(F.col("pcid").isNotNull() & F.col("itemid").isNotNull()).select(
        F.col("pcid").cast("string").alias("pcid"),
        id_text(views, "itemid").alias("itemid"),
        F.lit(1).alias("n"),
        stay.alias("dwell"),
    )
    links, few_devices = checked_broadcast(device_links(tables.device_map, tables.members), params.max_broadcast_rows)
    brands, few_products = checked_broadcast(product_brand_lists(tables.products), params.max_broadcast_rows)
    # Member devices that fit a broadcast let the views of all others leave before anything is shuffled.
    rows = typed.join(links, "pcid") if few_devices else typed
    if not (few_devices and few_products):
        rows = rows.groupBy("pcid", "itemid", *(["links"] if few_devices else [])).agg(F.sum("n").alias("n"), F.sum("dwell").alias("dwell"))
    if not few_devices:
        rows = dimension_join(rows, links, "pcid", max_broadcast_rows=0, keys_from=typed)
    with_brand = rows.join(brands, "itemid") if few_products else dimension_join(rows, brands, "itemid", max_broadcast_rows=0, keys_from=typed)
    return (
        with_brand.select(F.col("pcid").alias("userid"), F.explode("brands").alias("b"), "n", "dwell", "links")
        .groupBy("userid", F.col("b.brand_cd").alias("brand_cd"))
        .agg((F.sum("n") * F.max("links")).alias("events"), (F.sum("dwell") * F.max("links")).alias("dwell"))
    )


def restricted_brands(deals: DataFrame, codes: tuple[str, ...] | list[str]) -> DataFrame:
    """Distinct non-null brd_id (text) with a deal in one of the `codes` categories."""
    return (
        deals.where(F.col("cate1").isin(list(codes)) & F.col("brd_id").isNotNull())
        .select("brd_id")
        .distinct()
    )
