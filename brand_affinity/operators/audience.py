"""The best devices for each brand, without a row for every device and brand.

Each task scores its devices against a block of brands and keeps only the n best
devices of each brand; a window merges what the tasks kept. Most cells never get
that far: the n-th best share among the devices that know a brand is a bound that
every other device must reach, and it rises as a task finds better ones. Devices come in the
order of their ids, so a task keeps their places, which are small and order ties.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.functions.columns import round_score
from brand_affinity.operators.nmf import FactorModel
from brand_affinity.operators.scoring import brand_blocks, device_batches, rounded, score_chunk
from brand_affinity.session import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "brand_cd string, userid string, score double, observed boolean"
#: Entries that a task keeps: brands of a block times devices per brand; and found ones until it sorts them out.
KEPT_ENTRIES, WAITING_ENTRIES = 1_000_000, 500_000
#: Rows that a task hands on at once.
_ROWS_OUT = 100_000


def least_scores(flagged: DataFrame, n: int) -> DataFrame:
    """Per brand the n-th best rounded share among its own devices that may see it; brands with fewer have no row."""
    unexposed = flagged.groupBy("userid").agg((~F.bool_or("restricted")).alias("unexposed"))
    allowed = flagged.join(unexposed, "userid").where(~(F.col("restricted") & F.col("unexposed")))
    order = Window.partitionBy("brand_cd").orderBy(F.desc("score"), "userid")
    shares = allowed.select("brand_cd", "userid", round_score("staytime_ratio").alias("score"))
    return shares.withColumn("at", F.row_number().over(order)).where(F.col("at") == n).select("brand_cd", F.col("score").alias("least"))


def _keep_best(rows: pd.DataFrame, n: int) -> pd.DataFrame:
    rows = rows.iloc[np.lexsort((rows["device"], -rows["score"], rows["brand"]))]
    return rows[rows.groupby("brand", sort=False).cumcount() < n]


def _task(shared, n_factors: int, n: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        least = np.nan_to_num(block["least"].astype(np.float64))
        full = np.zeros(len(least), dtype=bool)  # a later device needs more than the n-th best score
        users = np.empty(0, dtype=object)
        kept, waiting = [], 0

        def sorted_out() -> pd.DataFrame:
            nonlocal users
            rows = _keep_best(pd.concat(kept, ignore_index=True), n)
            last = rows[rows.groupby("brand", sort=False).cumcount() == n - 1]
            least[last["brand"]], full[last["brand"]] = last["score"], True
            places, device = np.unique(rows["device"], return_inverse=True)
            users = users[places]
            return rows.assign(device=device.astype(np.int32))

        for whole in frames:
            for pdf in device_batches(whole, len(least)):
                _, score, observed = score_chunk(pdf, block, n_factors)
                score = rounded(score)
                hidden = pdf["unexposed"].to_numpy(dtype=bool)[:, None] & block["restricted"]
                device, brand = np.nonzero(((score > least) | ((score == least) & ~full)) & ~hidden)
                found = {"brand": brand.astype(np.int32), "device": (device + len(users)).astype(np.int32), "score": score[device, brand], "observed": observed[device, brand]}
                kept.append(pd.DataFrame(found))
                users = np.concatenate([users, pdf["userid"].to_numpy(dtype=object)])
                waiting += len(device)
                if waiting > WAITING_ENTRIES:
                    kept, waiting = [sorted_out()], 0
        if kept:
            best = sorted_out()
            for first in range(0, len(best), _ROWS_OUT):
                rows = best.iloc[first : first + _ROWS_OUT]
                yield pd.DataFrame({"brand_cd": block["brands"][rows["brand"]], "userid": users[rows["device"]], "score": rows["score"].to_numpy(), "observed": rows["observed"].to_numpy()})

    return run


def brand_audience(devices: DataFrame, model: FactorModel, flagged: DataFrame, restricted: DataFrame, n: int, max_rows: int) -> DataFrame:
    """brand_cd, rank from 1, userid, score, observed: the n best devices of every brand, ties to the smaller userid.

    Restricted brands leave out devices that have shown no interest in any of them.
    """
    devices = checkpoint(devices.sortWithinPartitions("userid"))  # read once for each block of brands
    found = None
    for block in brand_blocks(model, restricted, min(max_rows, max(1, KEPT_ENTRIES // n)), least_scores(flagged, n)):
        shared = devices.sparkSession.sparkContext.broadcast(block)
        part = devices.mapInPandas(_task(shared, model.n_factors, n), SCHEMA)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("brand_cd").orderBy(F.desc("score"), "userid")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("brand_cd", "rank", "userid", "score", "observed")
