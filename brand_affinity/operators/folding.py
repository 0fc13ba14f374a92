"""Factors for devices that the trained model does not know.

The brand factors stay fixed. A new device starts from its reproducible values and
takes the model's device update over its own ratings alone, so its factors depend on
no other device and tasks need nothing but their own rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brand_affinity.functions.hashing import init_factor_array
from brand_affinity.operators.nmf import FactorModel

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fold_in(p: np.ndarray, q: np.ndarray, ratings: np.ndarray, epochs: int, reg: float) -> np.ndarray:
    """A device's factors after `epochs` updates; `q` has a row for each of its ratings."""
    for _ in range(epochs):
        below = (q @ p) @ q + reg * len(q) * p
        p = np.divide(p * (ratings @ q), below, out=np.zeros_like(p), where=below != 0)
    return p


def new_device_rows(flagged: DataFrame, model: FactorModel, epochs: int, reg: float, seed: int) -> DataFrame:
    """One scoring row per device of `flagged` that the model lacks and that rated a brand of the model.

    `flagged` has userid, brand_cd, staytime_ratio and restricted.
    """
    brands = F.broadcast(model.brands) if model.broadcast_brands else model.brands
    rated = flagged.join(model.users.select("userid"), "userid", "left_anti").join(brands, "brand_cd")
    devices = rated.groupBy("userid").agg(
        F.sort_array(F.collect_list(F.struct("brand_cd", "staytime_ratio", "q"))).alias("rated"), (~F.bool_or("restricted")).alias("unexposed")
    )
    devices = devices.select(
        "userid",
        init_factor_array(seed, "u", "userid", model.n_factors).alias("p"),
        F.col("rated.brand_cd").alias("rated_brands"),
        F.col("rated.staytime_ratio").alias("rated_scores"),
        "unexposed",
        F.flatten("rated.q").alias("q"),
    )

    def solve(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in frames:
            pdf["p"] = [fold_in(np.asarray(p), np.asarray(q).reshape(len(r), -1), np.asarray(r), epochs, reg) for p, q, r in zip(pdf["p"], pdf["q"], pdf["rated_scores"])]
            yield pdf.drop(columns="q")

    return devices.mapInPandas(solve, "userid string, p array<double>, rated_brands array<string>, rated_scores array<double>, unexposed boolean")
