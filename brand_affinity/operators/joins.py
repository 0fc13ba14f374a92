"""Joining a large fact frame to a dimension keyed by the join key.

The views are the largest input, and a few keys (one shared device, a handful
of popular products) can hold a large share of them. `dimension_join` picks
the plan by measured size:

* a dimension of at most `max_broadcast_rows` rows and `MAX_BROADCAST_BYTES`
  is broadcast, so the fact side is never shuffled and hot keys cost nothing
  extra;
* for a larger dimension both sides are shuffled by key. Keys with more than
  `hot_key_rows` fact rows are dealt out over several tasks: each of their fact
  rows goes to one of them, their dimension row to all. One narrow pass over
  the key column finds these keys; nothing is stored and no fact row is
  computed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Of the rows as JSON text, which is about their size in memory.
MAX_BROADCAST_BYTES = 256_000_000
DEFAULT_HOT_KEY_ROWS = 1_000_000
#: Hot keys that are dealt out, the hottest first; adaptive execution splits what other keys overload.
MOST_HOT_KEYS = 10_000


def checked_broadcast(df: DataFrame, max_rows: int) -> tuple[DataFrame, bool]:
    """`df` with a broadcast hint when it has at most `max_rows` rows and `MAX_BROADCAST_BYTES`."""
    if max_rows <= 0:
        return df, False
    size = F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))
    rows, size = df.agg(F.count(F.lit(1)), size).first()
    small = rows <= max_rows and size <= MAX_BROADCAST_BYTES
    return F.broadcast(df) if small else df, small


def dimension_join(
    fact: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    max_broadcast_rows: int = 2_000_000,
    hot_key_rows: int = DEFAULT_HOT_KEY_ROWS,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join `fact` to `dim` on column `key`; `dim` has at most one row per key.

    `how` is 'inner', 'left_semi' or 'left_anti'. Null keys match nothing. Where `fact`
    is itself costly, `keys_from` names rows to count keys in, at least as many as it has.
    """
    if how not in ("inner", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    small, is_small = checked_broadcast(dim, max_broadcast_rows)
    if is_small:
        return fact.join(small, key, how)
    counted = (fact if keys_from is None else keys_from).where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    hot = counted.where(F.col("n") > hot_key_rows).orderBy(F.desc("n"), key).limit(MOST_HOT_KEYS).collect()
    if not hot:
        return fact.join(dim, key, how)
    tasks = fact.sparkSession.createDataFrame([(r[key], -(-r["n"] // hot_key_rows)) for r in hot], f"`{key}` {fact.schema[key].dataType.simpleString()}, hot_tasks int")
    dealt = lambda rows: rows.join(F.broadcast(tasks), key, "left").withColumn("hot_tasks", F.coalesce("hot_tasks", F.lit(1)))
    fact = dealt(fact).withColumn("hot_task", F.pmod(F.xxhash64(*fact.columns), "hot_tasks").cast("int")).drop("hot_tasks")
    dim = dealt(dim).withColumn("hot_task", F.explode(F.sequence(F.lit(0), F.col("hot_tasks") - 1))).drop("hot_tasks")
    return fact.join(dim, [key, "hot_task"], how).drop("hot_task")
