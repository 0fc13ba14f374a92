"""Intermediate tables in the session's shared checkpoint folder, and sorted groups inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from brand_affinity.session import remove_own_folder, run_folder


BATCH_ROWS = 1000
BATCH_BYTES = 4_000_000


def short_batches(df: DataFrame) -> DataFrame:
    """`df`, after telling its session to hand at most BATCH_ROWS rows or about BATCH_BYTES at a time to Python.

    Texts can be long, and a worker holds a whole batch of them. Smaller settings stay.
    """
    conf = df.sparkSession.conf
    for key, most in (("maxRecordsPerBatch", BATCH_ROWS), ("maxBytesPerBatch", BATCH_BYTES)):
        key = f"spark.sql.execution.arrow.{key}"
        now = conf.get(key).lower().removesuffix("b")
        if not now.isdigit() or not 0 < int(now) <= most:
            conf.set(key, most)
    return df


class Tables:
    """Tables that one call writes. `close` removes them all; what a result still reads belongs in another `Tables`."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark, self.folder, self.count = spark, run_folder(spark, label), 0

    def save(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.folder}/{self.count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def close(self) -> None:
        remove_own_folder(self.spark, self.folder)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Batches sorted by their first column, a long, cut anew so that no group of equal values is split."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        if rest is not None:
            table = pa.concat_tables([rest, table])
        keys = table.column(0).to_numpy()
        at = int(np.searchsorted(keys, keys[-1]))
        if at:
            yield table.slice(0, at).combine_chunks()
        rest = table.slice(at)
    if rest is not None:
        yield rest.combine_chunks()


def fixed_bytes(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """A column of binary values of `width` bytes each as a matrix of bytes."""
    a = column.combine_chunks()
    a = a.chunk(0) if isinstance(a, pa.ChunkedArray) else a
    at = np.frombuffer(a.buffers()[1], np.int32, 1, a.offset * 4)[0]
    return np.frombuffer(a.buffers()[2], np.uint8, len(a) * width, int(at)).reshape(-1, width)
