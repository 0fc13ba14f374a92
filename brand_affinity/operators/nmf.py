"""Non-negative matrix factorization of the dwell-share ratings.

The model is the unbiased multiplicative-update NMF of Luo et al. (IEEE
Transactions on Industrial Informatics 10(2), 2014), fitted to observed
ratings only:

    est(u,b) = sum_f p[u,f] q[b,f]
    p'[u,f]  = p[u,f] * sum_b q[b,f] r(u,b) / (sum_b q[b,f] est(u,b) + reg n_u p[u,f])
    q'[b,f]  = q[b,f] * sum_u p[u,f] r(u,b) / (sum_u p[u,f] est(u,b) + reg n_b q[b,f])

Both updates read the previous epoch's factors, and a zero denominator gives
0. Starting values come from `functions.hashing`, so every run agrees.

Layout: a fit packs the ratings once into blocks of devices with their factors
(see `device_blocks`), as many as the ratings need. An epoch is one pass over
the cached blocks: the device factors change in place, and brand-sized sums are
added up across tasks. The brand factors, a small table, are broadcast for the
next epoch. Blocks are checkpointed every few epochs, which bounds what a lost
executor costs. Where the brand factors are too many to broadcast, both sides
stay tables instead: the ratings and device factors, partitioned by device, are
joined without moving, and only the brand factors are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.functions.hashing import init_factor_array
from brand_affinity.operators import device_blocks
from brand_affinity.operators.joins import checked_broadcast
from brand_affinity.session import RunTables, checkpoint, checkpoint_root, static_partitioning

#: Bytes that a task may hold of the models' brand factors and their sums.
_BRAND_BYTES = 128_000_000
#: Fewest and most ratings per task of an epoch: each task hands on sums for every brand, however few its ratings.
_TASK_RATINGS, _MOST_TASK_RATINGS = 50_000, 500_000
#: Epochs from one checkpoint to the next.
_EPOCHS_KEPT = 10

@dataclass(frozen=True)
class FactorModel:
    """users: userid, p array<double>; brands: brand_cd, q array<double>."""

    users: DataFrame
    brands: DataFrame
    n_factors: int
    broadcast_brands: bool


def _partitions(spark) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def prepare_ratings(ratings: DataFrame, partitions: int | None = None) -> DataFrame:
    """userid, brand_cd, staytime_ratio hash-partitioned by device and checkpointed."""
    spark = ratings.sparkSession
    n = partitions or _partitions(spark)
    with static_partitioning(spark, n):
        return checkpoint(
            ratings.select("userid", "brand_cd", "staytime_ratio").repartition(n, "userid").sortWithinPartitions("userid")
        )


def init_factors(
    ratings: DataFrame, n_factors: int, seed: int, max_broadcast_rows: int, store: RunTables | None = None
) -> FactorModel:
    """Starting factors for every rated device and brand."""
    spark = ratings.sparkSession
    store = store or RunTables(spark, "factors")
    with static_partitioning(spark):
        users = checkpoint(
            ratings.select("userid")
            .distinct()
            .select("userid", init_factor_array(seed, "u", "userid", n_factors).alias("p"))
        )
    brands, _ = store.plain(
        ratings.select("brand_cd")
        .distinct()
        .select("brand_cd", init_factor_array(seed, "b", "brand_cd", n_factors).alias("q"))
    )
    _, small = checked_broadcast(brands, max_broadcast_rows)
    return FactorModel(users, brands, n_factors, small)


# Expressions are written as SQL text: one string per column keeps plan
# building cheap however many factors the model has.
def _dot(a: str, b: str, n: int) -> F.Column:
    return F.expr(" + ".join(f"{a}[{f}] * {b}[{f}]" for f in range(n)))


def clip_unit(col: F.Column) -> F.Column:
    """Clip to the rating scale [0, 1]."""
    return F.least(F.greatest(col, F.lit(0.0)), F.lit(1.0))


def _joined(ratings: DataFrame, model: FactorModel) -> DataFrame:
    brands = F.broadcast(model.brands) if model.broadcast_brands else model.brands
    return (
        ratings.join(model.users, "userid")
        .join(brands, "brand_cd")
        .withColumn("est", _dot("p", "q", model.n_factors))
    )


def _update(side_key: str, own: str, other: str, joined: DataFrame, n: int, reg: float) -> DataFrame:
    # The old factors are constant within a group; carrying them as n scalar
    # maxima keeps every buffer fixed-width, so the aggregate stays a
    # code-generated hash aggregate.
    aggs = ["count(1) AS n_rated"]
    aggs += [f"max({own}[{f}]) AS old{f}" for f in range(n)]
    aggs += [f"sum({other}[{f}] * staytime_ratio) AS num{f}" for f in range(n)]
    aggs += [f"sum({other}[{f}] * est) AS den{f}" for f in range(n)]
    agg = joined.groupBy(side_key).agg(*[F.expr(a) for a in aggs])
    new = ", ".join(
        f"coalesce(try_divide(old{f} * num{f}, den{f} + {reg!r} * n_rated * old{f}), 0.0D)" for f in range(n)
    )
    return agg.select(side_key, F.expr(f"array({new})").alias(own))


def nmf_epoch(ratings: DataFrame, model: FactorModel, reg: float) -> FactorModel:
    """One multiplicative update of both sides, lazily; both read the old factors."""
    joined = _joined(ratings, model)
    users = _update("userid", "p", "q", joined, model.n_factors, reg)
    brands = _update("brand_cd", "q", "p", joined, model.n_factors, reg)
    return FactorModel(users, brands, model.n_factors, model.broadcast_brands)


def training_rmse(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """ratings and rmse of the clipped estimate against the training ratings."""
    joined = _joined(ratings, model)
    return joined.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sqrt(F.avg(F.pow(F.col("staytime_ratio") - clip_unit(F.col("est")), 2))).alias("rmse"),
    )


def nmf_fit(
    ratings: DataFrame,
    n_factors: int = 20,
    n_epochs: int = 30,
    reg: float = 0.06,
    seed: int = 42,
    max_broadcast_rows: int = 2_000_000,
    track_error: bool = False,
) -> tuple[FactorModel, list[tuple[int, int, float]]]:
    """Fit the model to `ratings` (prepared by `prepare_ratings`).

    Returns the fitted model and, with `track_error`, (epoch, ratings, rmse)
    for epochs 0 to n_epochs, epoch e measured after e updates.
    """
    (model,), (errors,) = fit_settings(ratings, [(n_factors, n_epochs, reg)], seed, max_broadcast_rows, track_error)
    return model, errors


def fit_settings(
    ratings: DataFrame,
    settings: list[tuple[int, int, float]],
    seed: int = 42,
    max_broadcast_rows: int = 2_000_000,
    track_error: bool = False,
) -> tuple[list[FactorModel], list[list[tuple[int, int, float]]]]:
    """A model and its errors, as `nmf_fit` gives them, for each (factors, epochs, reg); one pass an epoch serves all."""
    counts = ratings.where("userid IS NOT NULL AND brand_cd IS NOT NULL").groupBy("brand_cd").agg(F.count(F.lit(1)).alias("n_rated"))
    counts, rows = checkpoint(counts.coalesce(ratings.sparkSession.sparkContext.defaultParallelism), lambda found: found.count())
    factors = [f for f, _, _ in settings]
    if rows <= max_broadcast_rows and 24 * rows * sum(factors) <= _BRAND_BYTES:
        return _fit_blocks(ratings, counts, settings, seed, track_error)
    if len(settings) > 1:
        fits = [nmf_fit(ratings, *setting, seed, max_broadcast_rows, track_error) for setting in settings]
        return [model for model, _ in fits], [errors for _, errors in fits]
    with static_partitioning(ratings.sparkSession):
        model, errors = _fit_joined(ratings, *settings[0], seed, max_broadcast_rows, track_error)
    return [model], [errors]


def _tasks(ratings: int, cores: int) -> int:
    """Tasks of an epoch: one for each core while that leaves each enough ratings, a multiple where they would hold too many."""
    turns = -(-ratings // (cores * _MOST_TASK_RATINGS))
    return cores * turns if turns > 1 else max(1, min(-(-ratings // _TASK_RATINGS), cores))


def _fit_blocks(ratings, counts, settings, seed, track_error):
    spark = ratings.sparkSession
    checkpoint_root(spark)
    most = max((f for f, _, _ in settings), default=0)
    brands = counts.select("brand_cd", "n_rated", init_factor_array(seed, "b", "brand_cd", most).alias("q")).toPandas().sort_values("brand_cd")
    names, n_rated = brands["brand_cd"].to_numpy(dtype=object), brands["n_rated"].to_numpy(dtype=np.float64)
    start = np.array(brands["q"].tolist(), dtype=np.float64).reshape(len(brands), most).T
    q = [start[:f].copy() for f, _, _ in settings]
    total = int(n_rated.sum())
    numbers = F.broadcast(spark.createDataFrame(list(zip(names.tolist(), range(len(names)))), "brand_cd string, at int"))
    devices = (
        ratings.where("userid IS NOT NULL")
        .join(numbers, "brand_cd")
        .groupBy("userid")
        .agg(F.collect_list(F.struct("at", F.coalesce("staytime_ratio", F.lit(0.0)).alias("share"))).alias("rated"))
        .select("userid", "rated.at", "rated.share", init_factor_array(seed, "u", "userid", most))
        .coalesce(_tasks(total, spark.sparkContext.defaultParallelism))
    )
    sizes = [f for f, _, _ in settings]
    state = devices.rdd.mapPartitions(lambda rows: device_blocks.blocks(rows, sizes)).persist(StorageLevel.MEMORY_AND_DISK)
    errors: list[list[tuple[int, int, float]]] = [[] for _ in settings]
    packets = min(state.getNumPartitions(), len(settings) * device_blocks.packets(len(names)))  # no task without sums
    for epoch in range(max((e for _, e, _ in settings), default=0)):
        regs = {m: reg for m, (_, epochs, reg) in enumerate(settings) if epoch < epochs}
        before, state = state, state.mapPartitions(device_blocks.epoch(spark.sparkContext.broadcast(q), regs)).persist(StorageLevel.MEMORY_AND_DISK)
        if (epoch + 1) % _EPOCHS_KEPT == 0:
            state.checkpoint()
        sums = state.mapPartitions(device_blocks.sums_of).reduceByKey(lambda a, b: a + b, packets).collectAsMap()
        before.unpersist()
        q = list(q)
        for m, reg in regs.items():
            parts = [sums[key] for key in sorted(k for k in sums if k[0] == m and k[1] is not None)]
            if parts:
                num, den = np.concatenate(parts, axis=2)
                q[m] = device_blocks.updated(q[m], num, den, n_rated, reg)
            if track_error and total:
                errors[m].append((epoch, total, float(np.sqrt(sums[m, None] / total))))
    store, models = RunTables(spark, "factors"), []
    for m, (size, epochs, _) in enumerate(settings):
        users, _ = store.plain(spark.createDataFrame(state.mapPartitions(device_blocks.device_factors(m)), "userid string, p array<double>", verifySchema=False))
        found, _ = store.plain(spark.createDataFrame(list(zip(names, q[m].T.tolist())), "brand_cd string, q array<double>"))
        models.append(FactorModel(users, found, size, True))
        if track_error:
            row = training_rmse(ratings, models[m]).first()
            errors[m].append((epochs, int(row["ratings"]), float(row["rmse"])))
    state.unpersist()
    return models, errors


def _fit_joined(ratings, n_factors, n_epochs, reg, seed, max_broadcast_rows, track_error):
    spark = ratings.sparkSession
    store = RunTables(spark, "factors")
    model = init_factors(ratings, n_factors, seed, max_broadcast_rows, store)
    handles: list = []
    errors: list[tuple[int, int, float]] = []
    for epoch in range(n_epochs):
        if track_error:
            row = training_rmse(ratings, model).first()
            errors.append((epoch, int(row["ratings"]), float(row["rmse"])))
        step = nmf_epoch(ratings, model, reg)
        # Device factors are checkpointed, which keeps their partitioning by
        # device. Brand factors are written as files: reading them back gives
        # fresh size estimates, so the estimates of the device factors grow
        # only additively from epoch to epoch (estimates multiplied through
        # inner joins would otherwise grow without bound).
        users = checkpoint(step.users)
        brands, hb = store.plain(step.brands)
        model = FactorModel(users, brands, n_factors, model.broadcast_brands)
        # Brand factors two epochs old are no longer read by anything.
        handles.append((hb,))
        if len(handles) > 2:
            for h in handles.pop(0):
                store.drop(h)
    if track_error:
        row = training_rmse(ratings, model).first()
        errors.append((n_epochs, int(row["ratings"]), float(row["rmse"])))
    return model, errors


def factors_long(model: FactorModel) -> DataFrame:
    """side ('u' or 'b'), id, f, value: one row per factor value."""
    users = model.users.select(
        F.lit("u").alias("side"), F.col("userid").alias("id"), F.posexplode("p").alias("f", "value")
    )
    brands = model.brands.select(
        F.lit("b").alias("side"), F.col("brand_cd").alias("id"), F.posexplode("q").alias("f", "value")
    )
    return users.unionByName(brands).select("side", "id", F.col("f").cast("int"), "value")


def numbered(ids: DataFrame) -> DataFrame:
    """Distinct ids with numbers from 0 without gaps (id_ix): each partition numbers its own, above those before it."""
    placed = checkpoint(ids.sort("id").select("id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")))
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("low"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", "low", before.alias("before"))  # one row per partition
    return placed.join(starts, "part").select("id", (F.col("at") - F.col("low") + F.col("before")).cast("int").alias("id_ix"))


def holdout_error(ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Per split ('train' or 'test', always both): ratings, those the model can score, and its error on them."""
    est = F.expr("least(greatest(aggregate(zip_with(p, q, (a, b) -> a * b), 0D, (s, x) -> s + x), 0D), 1D)")
    brands = F.broadcast(model.brands) if model.broadcast_brands else model.brands
    rated = ratings.join(model.users, "userid", "left").join(brands, "brand_cd", "left")
    known = F.col("p").isNotNull() & F.col("q").isNotNull()
    off = rated.select("split", F.when(known, F.col("staytime_ratio") - est).alias("off"))
    found = off.groupBy("split").agg(
        F.count(F.lit(1)).alias("ratings"), F.count("off").alias("scored"), F.sqrt(F.avg(F.col("off") * F.col("off"))).alias("rmse"), F.avg(F.abs("off")).alias("mae")
    )
    both = ratings.sparkSession.createDataFrame([("train",), ("test",)], "split string")
    return both.join(found, "split", "left").select("split", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("ratings", "scored")], "rmse", "mae")


def als_nonnegative_fit(
    ratings: DataFrame, n_factors: int = 20, reg: float = 0.06, max_iter: int = 10, seed: int = 42
) -> DataFrame:
    """Fallback model: MLlib's non-negative ALS on the same ratings.

    MLlib needs integer ids. They are numbered where the ids lie (see
    `numbered`), and the factors are returned against the text ids as side, id,
    f, value.
    """
    from pyspark.ml.recommendation import ALS

    user_ids = numbered(ratings.select(F.col("userid").alias("id")).distinct())
    brand_ids = numbered(ratings.select(F.col("brand_cd").alias("id")).distinct())
    indexed = ratings.join(user_ids.select(F.col("id").alias("userid"), F.col("id_ix").alias("u_ix")), "userid").join(
        brand_ids.select(F.col("id").alias("brand_cd"), F.col("id_ix").alias("b_ix")), "brand_cd"
    )
    als = ALS(
        rank=n_factors,
        regParam=reg,
        maxIter=max_iter,
        nonnegative=True,
        userCol="u_ix",
        itemCol="b_ix",
        ratingCol="staytime_ratio",
        seed=seed,
        coldStartStrategy="drop",
    )
    fitted = als.fit(indexed.select("u_ix", "b_ix", "staytime_ratio"))
    users = fitted.userFactors.join(user_ids, fitted.userFactors["id"] == user_ids["id_ix"]).select(
        F.lit("u").alias("side"), user_ids["id"].alias("id"), F.posexplode("features").alias("f", "value")
    )
    brands = fitted.itemFactors.join(brand_ids, fitted.itemFactors["id"] == brand_ids["id_ix"]).select(
        F.lit("b").alias("side"), brand_ids["id"].alias("id"), F.posexplode("features").alias("f", "value")
    )
    return users.unionByName(brands).select("side", "id", F.col("f").cast("int"), F.col("value").cast("double"))
