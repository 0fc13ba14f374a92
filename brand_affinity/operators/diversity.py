"""Brand lists that span several shop categories.

A device's brands are numbered within their category, best first, and a brand is worth its
score divided by its number. The k brands of highest worth make the list, so the second brand
of a category needs twice the score of another category's first.

Categories are scored whole: all their brands lie in one block, so each task knows the
numbers, and only the k best brands of each block leave it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.operators.nmf import FactorModel
from brand_affinity.operators.scoring import brand_blocks, device_batches, rounded, score_chunk

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SCHEMA = "userid string, brand_cd string, score double, cate1 string, worth double"


def brand_categories(deals: DataFrame) -> DataFrame:
    """brand_cd and cate1, the category of most of its deals, the smaller code among equals."""
    counted = deals.where("brd_id is not null and cate1 is not null").groupBy("brd_id", "cate1").agg(F.count(F.lit(1)).alias("n"))
    most = counted.groupBy(F.col("brd_id").alias("brand_cd")).agg(F.min(F.struct(-F.col("n"), "cate1")).alias("m"))
    return most.select("brand_cd", "m.cate1")


def best_of_categories(points: np.ndarray, groups: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """(columns, worth) of each row's k brands of highest worth; ties go to the smaller column. Less than 0 points make no candidate.

    Points are whole numbers, so that equal fractions give equal quotients.
    """
    columns, worth = [], []
    for group in groups:
        best = np.argsort(-points[:, group], axis=1, kind="stable")[:, :k]
        columns.append(group[best])
        worth.append(np.take_along_axis(points, columns[-1], axis=1) / np.arange(1, best.shape[1] + 1))
    columns, worth = np.concatenate(columns, axis=1), np.concatenate(worth, axis=1)
    best = np.lexsort((columns, -worth), axis=1)[:, :k]
    return np.take_along_axis(columns, best, axis=1), np.take_along_axis(worth, best, axis=1)


def _task(shared, n_factors: int, k: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        brands, cate1 = block["brands"], block["cate1"]
        if not len(brands):
            return
        group = pd.factorize(block["category"])[0]
        order = np.argsort(group, kind="stable")
        groups = np.split(order, np.flatnonzero(np.diff(group[order])) + 1)
        for whole in frames:
            for pdf in device_batches(whole, len(brands)):
                score = rounded(score_chunk(pdf, block, n_factors)[1])
                points = np.rint(score * 1000)
                points[pdf["unexposed"].to_numpy(dtype=bool)[:, None] & block["restricted"]] = -1
                columns, worth = best_of_categories(points, groups, k)
                device, place = np.nonzero(worth >= 0)
                column = columns[device, place]
                yield pd.DataFrame({
                    "userid": pdf["userid"].to_numpy(dtype=object)[device], "brand_cd": brands[column], "score": score[device, column],
                    "cate1": cate1[column], "worth": worth[device, place],
                })

    return run


def diverse_lists(devices: DataFrame, model: FactorModel, restricted: DataFrame, categories: DataFrame, k: int, max_rows: int) -> DataFrame:
    """userid, rank from 1, brand_cd, score, cate1 of each device's k brands of highest worth.

    A brand without a category is one of its own. Restricted brands leave out devices that have shown no interest in any.
    """
    own = F.coalesce(F.concat(F.lit("c"), "cate1"), F.concat(F.lit("b"), "brand_cd"))
    categories = model.brands.select("brand_cd").join(categories, "brand_cd", "left").withColumn("category", own)
    found = None
    for block in brand_blocks(model, restricted, max_rows, categories, "category"):
        shared = devices.sparkSession.sparkContext.broadcast(block)
        part = devices.mapInPandas(_task(shared, model.n_factors, k), SCHEMA)
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("userid").orderBy(F.desc("worth"), "brand_cd")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("userid", "rank", "brand_cd", "score", "cate1")
