"""Scoring every rated device against every rated brand, without a grid.

The job scores each device on every brand the model knows: its own share
where it has one, the clipped prediction p . q otherwise, rounded to three
places, ranked with ties to the smaller brand id, cut at k and then
suppressed. Materializing users x brands rows (a cross join) would be the
largest dataset of the job; instead each task takes a batch of device rows
(factor vector, rated brands and shares, exposure flag) and scores it
against the brand factors as one dense matrix product in NumPy, keeping only
what the caller asks for: the k best per device, the final lists, the tie
report, or, for the grid reports, every cell. Grid cells leave a task as
one row of numbers per device; Spark makes the rows of single cells from them.

The brand factors reach the tasks in blocks of bounded size, each a Spark
broadcast. Every block is scored on its own and gives its k best per device; a
Spark window merges them. One block, the usual case, needs no merging.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from brand_affinity.operators.nmf import FactorModel
from brand_affinity.operators.ranking import collect_ranked_lists
from pyspark import cloudpickle

# The task functions below are shipped by value, so Python workers can run
# them without this package being installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID_SCHEMA = "userid string, est array<double>, score array<double>, observed array<boolean>"
RANKED_SCHEMA = (
    "userid string, rank int, brand_cd string, score double, observed boolean, "
    "restricted boolean, unexposed boolean"
)
BEST_SCORES_SCHEMA = "userid string, score double, n bigint"

_CELL_BUDGET = 2_000_000
#: Cells computed together, few enough to stay in a core's cache.
_CACHED_CELLS = 32_768
#: Bytes of brand ids and factors that one broadcast may hold.
_BLOCK_BYTES = 64_000_000


def device_rows(flagged: DataFrame, model: FactorModel) -> DataFrame:
    """One row per rated device: userid, p, rated brands, their shares, unexposed.

    `flagged` is the output of `restricted_exposure`. A device's rated list is
    at most the number of brands, so every group is bounded.
    """
    per_user = flagged.groupBy("userid").agg(
        F.collect_list(F.struct("brand_cd", "staytime_ratio")).alias("rated"),
        (~F.bool_or("restricted")).alias("unexposed"),
    )
    return per_user.join(model.users, "userid").select(
        "userid",
        "p",
        F.col("rated.brand_cd").alias("rated_brands"),
        F.col("rated.staytime_ratio").alias("rated_scores"),
        "unexposed",
    )


def brand_blocks(model: FactorModel, restricted: DataFrame, max_rows: int, more: DataFrame | None = None, together: str = "brand_cd") -> Iterator[dict]:
    """The brands in blocks, one at a time on the driver.

    `more` may add columns by brand_cd. Brands with the same value of `together` share a block.
    """
    flags = restricted.select(F.col("brd_id").alias("brand_cd"), F.lit(True).alias("_r")).distinct()
    brands = model.brands.join(flags, "brand_cd", "left")
    brands = brands.select("brand_cd", "q", F.coalesce("_r", F.lit(False)).alias("restricted"))
    brands = brands if more is None else brands.join(more, "brand_cd", "left")
    rows = max(1, min(max_rows, _BLOCK_BYTES // (8 * model.n_factors + 64)))
    blocks = max(1, -(-model.brands.count() // rows))
    for b in range(blocks):
        pdf = brands.where(F.pmod(F.xxhash64(together), F.lit(blocks)) == b).toPandas().sort_values("brand_cd", kind="stable")
        yield {
            "brands": pdf["brand_cd"].to_numpy(dtype=object),
            "q": np.array(pdf["q"].tolist(), dtype=np.float64).reshape(len(pdf), model.n_factors),
            "restricted": pdf["restricted"].to_numpy(dtype=bool),
            **({} if more is None else {c: pdf[c].to_numpy() for c in more.columns if c != "brand_cd"}),
        }


def score_chunk(pdf: pd.DataFrame, block: dict, n_factors: int):
    brands = block["brands"]
    q = block["q"]
    m = len(brands)
    c = len(pdf)
    p = np.array(pdf["p"].tolist(), dtype=np.float64).reshape(c, n_factors)
    est = np.zeros((c, m), dtype=np.float64)
    factors = np.ascontiguousarray(q.T)
    step = max(1, _CACHED_CELLS // max(1, m))
    for start in range(0, c, step):
        part = est[start : start + step]
        for f in range(n_factors):
            part += p[start : start + step, f : f + 1] * factors[f]
        np.clip(part, 0.0, 1.0, out=part)
    score = est.copy()
    observed = np.zeros((c, m), dtype=bool)
    row, column, share = rated_cells(pdf, brands)
    score[row, column] = share
    observed[row, column] = True
    return est, score, observed


def rated_cells(pdf: pd.DataFrame, brands: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(device, brand, share) of the devices' own ratings, the first two as places in `pdf` and `brands`."""
    lens = np.fromiter((len(x) for x in pdf["rated_brands"]), dtype=np.int64, count=len(pdf))
    if not lens.sum() or not len(brands):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    rated = np.concatenate([np.asarray(x, dtype=object) for x in pdf["rated_brands"]])
    share = np.concatenate([np.asarray(x, dtype=np.float64) for x in pdf["rated_scores"]])
    at = pd.Index(brands).get_indexer(rated)
    hit = at >= 0
    return np.repeat(np.arange(len(pdf)), lens)[hit], at[hit], share[hit]


def best_cells(pdf: pd.DataFrame, block: dict, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(brands, rounded scores, observed) of each device's k best brands, best first, ties to the smaller place.

    A matrix product finds the brands that can be among them; only these are scored digit for digit as in `score_chunk`.
    """
    q = block["q"]
    c, m = len(pdf), len(q)
    p = np.array(pdf["p"].tolist(), dtype=np.float64).reshape(c, q.shape[1])
    near = p @ q.T
    np.clip(near, 0.0, 1.0, out=near)
    row, column, share = rated_cells(pdf, block["brands"])
    near[row, column] = share
    last = np.partition(near, m - k, axis=1)[:, m - k]
    device, brand = np.nonzero(near >= last[:, None] - 0.002)  # rounding moves two scores by 0.001 at most
    score = np.zeros(len(device))
    for pf, qf in zip(p.T, q.T):
        score += pf[device] * qf[brand]
    np.clip(score, 0.0, 1.0, out=score)
    observed = np.zeros((c, m), dtype=bool)
    observed[row, column] = True
    observed = observed[device, brand]
    score[observed] = near[device, brand][observed]
    score = rounded(score)
    order = np.lexsort((brand, -score, device))
    best = order[np.searchsorted(device, np.arange(c))[:, None] + np.arange(k)]
    return brand[best], score[best], observed[best]


def device_batches(pdf: pd.DataFrame, m: int):
    step = max(1, _CELL_BUDGET // max(1, m))
    for start in range(0, len(pdf), step):
        yield pdf.iloc[start : start + step].reset_index(drop=True)


def rounded(score: np.ndarray) -> np.ndarray:
    return np.rint(score * 1000.0) / 1000.0


def best_columns(shown: np.ndarray, k: int) -> np.ndarray:
    """Per row the columns of its k highest values, highest first, ties to the smaller column."""
    c, m = shown.shape
    last = np.partition(shown, m - k, axis=1)[:, m - k]
    row, col = np.nonzero(shown >= last[:, None])
    order = np.lexsort((col, -shown[row, col], row))
    first = np.searchsorted(row, np.arange(c))
    return col[order][first[:, None] + np.arange(k)]


def _lists(cells: np.ndarray) -> pa.Array:
    """An Arrow list for each row of `cells`."""
    c, m = cells.shape
    return pa.ListArray.from_arrays(np.arange(c + 1, dtype=np.int32) * np.int32(m), pa.array(cells.ravel()))


def _make_grid(bc, n_factors: int):
    def run(batches):
        block = bc.value
        m = len(block["brands"])
        for batch in batches:
            for pdf in device_batches(batch.to_pandas(), m):
                cells = [_lists(x) for x in score_chunk(pdf, block, n_factors)]
                yield pa.RecordBatch.from_arrays([pa.array(pdf["userid"], pa.string()), *cells], ["userid", "est", "score", "observed"])

    return run


def _make_scorer(bc, n_factors: int, mode: str, k: int):
    def run(iterator):
        block = bc.value
        brands = block["brands"]
        restricted = block["restricted"]
        m = len(brands)
        for whole in iterator:
            for pdf in device_batches(whole, m):
                if len(pdf) == 0 or m == 0:
                    continue
                users = pdf["userid"].to_numpy(dtype=object)
                if mode == "best scores":
                    shown = rounded(score_chunk(pdf, block, n_factors)[1])
                    # All scores down to the (k + 1)-th best, with how often each occurs.
                    at = m - 1 - min(k, m - 1)
                    last = np.partition(shown, at, axis=1)[:, at : at + 1]
                    row, col = np.nonzero(shown >= last)
                    best = pd.DataFrame({"userid": users[row], "score": shown[row, col]})
                    yield best.groupby(["userid", "score"], as_index=False).size().rename(columns={"size": "n"})
                    continue
                kk = min(k, m)
                top, top_scores, top_obs = best_cells(pdf, block, kk)
                unexposed = pdf["unexposed"].to_numpy(dtype=bool)
                top_restricted = restricted[top]
                yield pd.DataFrame(
                    {
                        "userid": np.repeat(users, kk),
                        "rank": np.tile(np.arange(1, kk + 1, dtype=np.int32), len(pdf)),
                        "brand_cd": brands[top].ravel(),
                        "score": top_scores.ravel(),
                        "observed": top_obs.ravel(),
                        "restricted": top_restricted.ravel(),
                        "unexposed": np.repeat(unexposed, kk),
                    }
                )

    return run


def _apply(devices: DataFrame, model: FactorModel, restricted: DataFrame, mode: str, k: int, max_rows: int) -> list[DataFrame]:
    """What `mode` asks for, from each block of brands."""
    schema = {"ranked": RANKED_SCHEMA, "best scores": BEST_SCORES_SCHEMA}[mode]
    out = []
    for block in brand_blocks(model, restricted, max_rows):
        shared = devices.sparkSession.sparkContext.broadcast(block)
        out.append(devices.mapInPandas(_make_scorer(shared, model.n_factors, mode, k), schema))
    return out


def score_grid(devices: DataFrame, model: FactorModel, restricted: DataFrame, max_rows: int) -> DataFrame:
    """Every device x brand cell: est (clipped prediction), score and observed."""
    spark, out = devices.sparkSession, None
    for block in brand_blocks(model, restricted, max_rows):
        shared = spark.sparkContext.broadcast(block)
        names = F.broadcast(spark.createDataFrame(list(enumerate(block["brands"].tolist())), "at int, brand_cd string"))
        scored = devices.select("userid", "p", "rated_brands", "rated_scores").mapInArrow(_make_grid(shared, model.n_factors), GRID_SCHEMA)
        cells = scored.select("userid", "score", "observed", F.posexplode("est").alias("at", "est")).join(names, "at")
        cells = cells.select("userid", "brand_cd", "est", F.get("score", "at").alias("score"), F.get("observed", "at").alias("observed"))
        out = cells if out is None else out.unionByName(cells)
    return out


def rank_brands(
    devices: DataFrame, model: FactorModel, restricted: DataFrame, k: int, max_rows: int
) -> DataFrame:
    """The k best rounded scores per device, before suppression, with flags."""
    order = Window.partitionBy("userid").orderBy(F.desc("score"), F.asc("brand_cd"))
    blocks = _apply(devices, model, restricted, "ranked", k, max_rows)
    if len(blocks) == 1:
        return blocks[0]  # ranked among all brands already
    best = reduce(DataFrame.unionByName, blocks)
    return best.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)


def ranked_lists(
    devices: DataFrame, model: FactorModel, restricted: DataFrame, k: int, max_rows: int
) -> DataFrame:
    """userid, brands, scores: each device's final list after suppression."""
    return collect_ranked_lists(rank_brands(devices, model, restricted, k, max_rows))


def cut_ties(
    devices: DataFrame, model: FactorModel, restricted: DataFrame, k: int, max_rows: int
) -> DataFrame:
    """Devices whose k-th and (k+1)-th best rounded scores are equal.

    The k-th best score of all brands is no lower than any block's (k+1)-th
    best, so the blocks' best scores hold every brand that shares it.
    """
    blocks = _apply(devices, model, restricted, "best scores", k, max_rows)
    scores = reduce(DataFrame.unionByName, blocks).groupBy("userid", "score").agg(F.sum("n").alias("n"))
    above = Window.partitionBy("userid").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    placed = scores.withColumn("above", F.coalesce(F.sum("n").over(above), F.lit(0)))
    cut = placed.where((F.col("above") < k) & (F.col("above") + F.col("n") > k))
    return cut.select("userid", F.col("score").alias("cut_score"), F.col("n").alias("tied"), (k - F.col("above")).alias("inside"))
