"""Brands that the same devices spend their time on.

The similarity of two brands is the cosine of their dwell shares over all
devices. Each task sums the products of its own devices for every pair of
brands before anything is shuffled, so what leaves it is at most one row per
pair and block, however many devices share the pair. A device with very many
brands is worked off in blocks of pairs.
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

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAIRS_AT_A_TIME = 1_000_000


def pair_sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per pair of brands that devices of a batch share: the sum of products, and the devices."""
    for pdf in frames:
        if pdf.empty:
            continue
        counts = pdf["brands"].map(len).to_numpy()
        names, code = np.unique(np.concatenate(pdf["brands"].tolist()).astype(object), return_inverse=True)
        device = np.repeat(np.arange(len(pdf)), counts)
        order = np.lexsort((code, device))
        code, share = code[order], np.concatenate(pdf["shares"].tolist())[order]
        later = np.repeat(np.cumsum(counts), counts) - np.arange(len(code)) - 1  # further brands of the same device
        done = np.cumsum(later)
        cuts = np.searchsorted(done, np.arange(0, done[-1], PAIRS_AT_A_TIME), "right")
        for a, b in zip(cuts, np.append(cuts[1:], len(code))):
            n = later[a:b]
            left = np.repeat(np.arange(a, b), n)
            right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(n) - n, n)
            pairs, which = np.unique(code[left] * len(names) + code[right], return_inverse=True)
            yield pd.DataFrame({
                "a": names[pairs // len(names)],
                "b": names[pairs % len(names)],
                "product": np.bincount(which, share[left] * share[right], len(pairs)),
                "devices": np.bincount(which, minlength=len(pairs)),
            })


def similar_brands(ratings: DataFrame, k: int) -> DataFrame:
    """Per brand its k most similar brands by rounded similarity, ties to the smaller id.

    `ratings` has one positive share per device and brand. A brand that shares
    no device with another has no row.
    """
    rated = ratings.groupBy("userid").agg(F.collect_list(F.struct("brand_cd", "staytime_ratio")).alias("r"))
    lists = rated.where(F.size("r") > 1).select(F.col("r.brand_cd").alias("brands"), F.col("r.staytime_ratio").alias("shares"))
    sums = lists.mapInPandas(pair_sums, "a string, b string, product double, devices bigint")
    sums = sums.groupBy("a", "b").agg(F.sum("product").alias("product"), F.sum("devices").alias("common_devices"))
    squares = ratings.groupBy("brand_cd").agg(F.sum(F.col("staytime_ratio") * F.col("staytime_ratio")).alias("square"))
    pairs = sums.join(squares.select(F.col("brand_cd").alias("a"), F.col("square").alias("square_a")), "a")
    pairs = pairs.join(squares.select(F.col("brand_cd").alias("b"), F.col("square").alias("square_b")), "b")
    pairs = pairs.withColumn("cosine", F.col("product") / F.sqrt(F.col("square_a") * F.col("square_b")))
    pairs = pairs.select(round_score("cosine").alias("similarity"), "common_devices", F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"))
    best = Window.partitionBy("brand_cd").orderBy(F.desc("similarity"), "similar_brand_cd")
    ranked = pairs.select(F.col("p.a").alias("brand_cd"), F.col("p.b").alias("similar_brand_cd"), "similarity", "common_devices")
    ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("brand_cd", "rank", "similar_brand_cd", "similarity", "common_devices")
