"""Pruning rare devices and rare brands.

A device needs `min_user_events` events with a brand and a brand needs
`min_brand_events` events; rows count, not distinct partners, and a count
equal to the threshold survives. Null-brand events never count toward a
device and are never removed by the brand pass, so they stay exactly as long
as their device stays. Alternating the two passes until a round removes
nothing gives the unique largest two-threshold core.

The loop runs on the reduced edges (one row per device and brand with its
event count), never on raw views. The edges are hash-partitioned by device
once; the device pass is then a window within partitions and the brand pass
a partial aggregate plus a broadcast of the (size-checked) rare-brand set, so
a round shuffles only brand counts. Each round is checkpointed to shared
storage, which cuts the lineage and keeps the partitioning, and only a row
count returns to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.operators.joins import checked_broadcast
from brand_affinity.session import RunTables, checkpoint, partitions_for, static_partitioning


def _branded(events_col: str = "events") -> F.Column:
    return F.when(F.col("brand_cd").isNotNull(), F.col(events_col)).otherwise(F.lit(0))


def user_event_counts(edges: DataFrame) -> DataFrame:
    """userid and branded, its number of events with a non-null brand."""
    return edges.groupBy("userid").agg(F.sum(_branded()).alias("branded"))


def brand_event_counts(edges: DataFrame) -> DataFrame:
    """brand_cd (non-null) and events, its number of events."""
    return (
        edges.where(F.col("brand_cd").isNotNull())
        .groupBy("brand_cd")
        .agg(F.sum("events").alias("events"))
    )


def prune_user_edges(edges: DataFrame, min_user_events: int) -> DataFrame:
    """One device pass over edges: drop devices with fewer branded events."""
    total = F.sum(_branded()).over(Window.partitionBy("userid"))
    return edges.withColumn("_branded", total).where(F.col("_branded") >= min_user_events).drop("_branded")


def prune_brand_edges(edges: DataFrame, min_brand_events: int, max_broadcast_rows: int) -> DataFrame:
    """One brand pass over edges: drop brands with fewer events; keep null brands."""
    rare = brand_event_counts(edges).where(F.col("events") < min_brand_events).select("brand_cd")
    rare = checkpoint(rare.coalesce(edges.sparkSession.sparkContext.defaultParallelism))  # counted once, for the check and the join
    rare, _ = checked_broadcast(rare, max_broadcast_rows)
    return edges.join(rare, "brand_cd", "left_anti")


@dataclass(frozen=True)
class RoundStats:
    round: int
    rows: int
    users: int
    brands: int


def prepare_edges(edges: DataFrame, partitions: int | None = None) -> DataFrame:
    """Hash-partition edges by device and checkpoint them.

    The joins behind them run first, under adaptive execution, which splits
    their skewed partitions; only the partitioning by device is static.
    """
    spark = edges.sparkSession
    store = RunTables(spark, "edges")
    reduced, written = store.plain(edges)
    n = partitions or partitions_for(spark, reduced.count())
    with static_partitioning(spark):
        out = checkpoint(reduced.repartition(n, "userid").sortWithinPartitions("userid"))
    store.drop(written)
    return out


def core_edges(
    edges: DataFrame,
    min_brand_events: int,
    min_user_events: int,
    max_broadcast_rows: int = 2_000_000,
    with_stats: bool = False,
    prepared: bool = False,
) -> tuple[DataFrame, list[RoundStats]]:
    """Prune edges to their two-threshold core.

    Returns the core edges and, with `with_stats`, one RoundStats per round up
    to the first round that removes nothing. `prepared` says that `edges`
    already come from `prepare_edges`.
    """
    current = edges if prepared else prepare_edges(edges)
    with static_partitioning(edges.sparkSession, current.rdd.getNumPartitions()):
        return _core_edges(current, min_brand_events, min_user_events, max_broadcast_rows, with_stats)


def _core_edges(current, min_brand_events, min_user_events, max_broadcast_rows, with_stats):
    count = current.count()
    stats: list[RoundStats] = []
    r = 0
    while True:
        r += 1
        users_pruned = prune_user_edges(current, min_user_events)
        pruned = prune_brand_edges(users_pruned, min_brand_events, max_broadcast_rows)
        nxt, s = checkpoint(pruned, lambda rows: _sizes(rows).first())
        new_count = s["edges"]
        if with_stats:
            stats.append(RoundStats(r, int(s["events"]), int(s["users"]), int(s["brands"])))
        current = nxt
        if new_count == count:
            break
        count = new_count
    return current, stats


def interaction_stats(edges: DataFrame) -> DataFrame:
    """users, brands (a null brand counts as one more), events and density.

    density = 100 x events / (users x brands), null when that product is 0.
    """
    return _with_density(_sizes(edges).withColumn("brands", F.col("brands") + F.col("no_brand")))


def _sizes(edges: DataFrame) -> DataFrame:
    """users, brands, no_brand (1 if any brand is null), events and edges.

    One pass: each device is counted at one of its edges, and only a row per brand is
    shuffled where the edges are partitioned by device.
    """
    at = F.row_number().over(Window.partitionBy("userid").orderBy("userid"))
    per_brand = edges.select("userid", "brand_cd", "events", at.alias("at")).groupBy("brand_cd").agg(
        F.count_if((F.col("at") == 1) & F.col("userid").isNotNull()).alias("users"),
        F.sum("events").alias("events"),
        F.count(F.lit(1)).alias("edges"),
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return per_brand.agg(
        total("users"),
        F.count("brand_cd").alias("brands"),
        F.count_if(F.col("brand_cd").isNull()).alias("no_brand"),
        total("events"),
        total("edges"),
    )


def _with_density(agg: DataFrame) -> DataFrame:
    cells = F.col("users") * F.col("brands")
    return agg.select(
        F.col("users").cast("long").alias("users"),
        F.coalesce(F.col("brands"), F.lit(0)).cast("long").alias("brands"),
        F.col("events"),
        F.when(cells > 0, F.lit(100.0) * F.col("events") / cells.cast("double")).alias("density"),
    )


def approx_interaction_stats(edges: DataFrame) -> DataFrame:
    """interaction_stats with distinct counts estimated by HyperLogLog sketches.

    A sketch lists its values while they are few, so small counts are exact.
    """
    est = edges.agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("userid"), 14)).alias("users_est"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("brand_cd"), 14)).alias("brands_est"),
        F.max(F.when(F.col("brand_cd").isNull(), F.lit(1)).otherwise(F.lit(0))).alias("null_brand"),
        F.coalesce(F.sum("events"), F.lit(0)).cast("long").alias("events"),
    ).first()
    users = est["users_est"] or 0
    brands = est["brands_est"] or 0
    brands += int(est["null_brand"] or 0)
    spark = edges.sparkSession
    row = spark.createDataFrame(
        [(int(users), int(brands), int(est["events"]))], "users long, brands long, events long"
    )
    return _with_density(row)
