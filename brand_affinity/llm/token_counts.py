"""Token counts of a corpus for every context limit, from an exact histogram of lengths.

Documents are encoded whole and counted by their number of tokens. The histogram
has one row per length that occurs, so sums from its long end answer, for any
limit: how many documents fit, how many tokens remain when longer ones are cut,
and which quantile the limit is. Null and empty texts have no tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brand_affinity.llm.tables import short_batches
from brand_affinity.llm.text_arrays import slices, text_buffers
from brand_affinity.llm.token_ids import encoder


def token_count(text, ranks_path: str):
    """Column: the number of tokens of a whole text."""

    @F.arrow_udf("bigint")
    def count(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder(ranks_path)
        for texts in parts:
            offsets = text_buffers(texts)[1]
            yield pa.array(np.concatenate([np.zeros(0, np.int64), *(np.diff(encode(texts.slice(i, j - i))[1]) for i, j in slices(offsets))]))

    return count(text)


def length_histogram(documents: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """(n_tokens, n_docs): how many documents have each encoded length."""
    lengths = short_batches(documents).select(token_count(F.col(text_col), ranks_path).alias("n_tokens"))
    return lengths.groupBy("n_tokens").agg(F.count("*").alias("n_docs"))


def limits(histogram: DataFrame) -> DataFrame:
    """The histogram with its running sums; each length is also a context limit.

    docs_over: documents longer than the limit. truncated_tokens: tokens left when
    every document is cut to the limit. share_within: share of documents that fit.
    The window runs over one row per different length, never over documents.
    """
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    tokens = F.col("n_tokens") * F.col("n_docs")
    over = F.coalesce(F.sum("n_docs").over(longer), F.lit(0))
    tokens_over = F.coalesce(F.sum(tokens).over(longer), F.lit(0))
    total, docs = F.sum(tokens).over(every), F.sum("n_docs").over(every)
    return histogram.select(
        "n_tokens",
        "n_docs",
        over.alias("docs_over"),
        (total - tokens_over).alias("tokens_within"),
        (total - tokens_over + F.col("n_tokens") * over).alias("truncated_tokens"),
        total.alias("total_tokens"),
        ((docs - over) / docs).alias("share_within"),
    )


def tokens_at(sums: DataFrame, limit: int) -> DataFrame:
    """One row for any limit: documents within and over it, and the tokens left when longer ones are cut to it."""
    within = F.col("n_tokens") <= limit
    return sums.agg(
        F.coalesce(F.sum(F.when(within, F.col("n_docs"))), F.lit(0)).alias("docs_within"),
        F.coalesce(F.sum(F.when(~within, F.col("n_docs"))), F.lit(0)).alias("docs_over"),
        F.coalesce(F.sum(F.least(F.col("n_tokens"), F.lit(limit)) * F.col("n_docs")), F.lit(0)).alias("truncated_tokens"),
    )
