"""Member brand events from a stream of views.

The view log is read as a file stream; the device map, the member records and
the product catalog are static tables joined to every micro-batch. Each view
becomes one event per graded member link of its device and per brand pair of
its regular product, exactly as in the batch event log, so the streamed
events of every day equal the batch events of a window covering it.

Running totals are kept by Structured Streaming's state store (one state row
per key) and merged by `foreachBatch` into a new version of the output table,
which holds one row per key. A micro-batch that is replayed after a failure
writes its own version again, so no batch counts twice. No watermark is set:
every late row must still count, so state is kept per key for as long as
the query runs, and it grows with the number of keys, not with rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from brand_affinity.functions.columns import dwell, id_text
from brand_affinity.operators import extract
from brand_affinity.operators.joins import checked_broadcast
from brand_affinity.session import folder_names, is_folder, remove_own_folder
from brand_affinity.sources.tables import SourceTables, VIEWS


def view_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The view log of `source_dir` read as a stream.

    The log is a single file or a folder of files, which may be partitioned by
    `dt`. Each trigger takes all files present, or at most `files_per_batch`.
    """
    path = f"{source_dir.rstrip('/')}/{VIEWS}.parquet"
    fields = [StructField("dt", StringType()) if f.name == "dt" else f for f in spark.read.parquet(path).schema]
    files = path if is_folder(spark, path) else path.replace(".parquet", "*.parquet")
    return folder_stream(spark, files, StructType(fields), files_per_batch)


def folder_stream(spark: SparkSession, folder: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """Views arriving as Parquet files in `folder`."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def stream_events(views: DataFrame, tables: SourceTables, max_broadcast_rows: int) -> DataFrame:
    """Streaming member brand events, with view_ts kept: dt, userid, brand_cd, staytime, view_ts."""
    links, _ = checked_broadcast(extract.device_links(tables.device_map, tables.members), max_broadcast_rows)
    brands, _ = checked_broadcast(extract.product_brand_lists(tables.products), max_broadcast_rows)
    typed = views.select(
        "dt",
        F.col("pcid").cast("string").alias("pcid"),
        id_text(views, "itemid").alias("itemid"),
        dwell("staytime").alias("staytime"),
        "view_ts",
    )
    joined = typed.join(links, "pcid").join(brands, "itemid")
    return joined.select(
        "dt", F.col("pcid").alias("userid"), F.explode("brands").alias("b"), "staytime", "view_ts", "links"
    ).select(
        "dt",
        "userid",
        F.col("b.brand_cd").alias("brand_cd"),
        "staytime",
        "view_ts",
        F.explode(F.array_repeat(F.lit(1), F.col("links").cast("int"))).alias("_copy"),
    ).drop("_copy")


def append_events(events: DataFrame, output_path: str, checkpoint_path: str):
    """Append streamed events to a Parquet table; the file sink commits each
    batch exactly once, recorded in its log and in the query checkpoint."""
    return (
        events.writeStream.format("parquet")
        .option("path", output_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def update_totals(totals: DataFrame, table_path: str, checkpoint_path: str, keys: list[str]):
    """Keep the totals at `table_path`, one row per key, current with every micro-batch.

    Each batch merges the keys it changed into the newest version before it and
    writes the result to `<table_path>/batch=<id>`, so a replayed batch writes the
    same version again. Versions that this run wrote and replaced are removed.
    """
    written: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = [v for v in versions(spark, table_path) if v < batch_id]
        merged = batch.select("*", F.lit(True).alias("_new"))
        if before:
            old = spark.read.schema(batch.schema).parquet(f"{table_path}/batch={before[-1]}")
            merged = merged.unionByName(old.select("*", F.lit(False).alias("_new")))
        values = [c for c in batch.columns if c not in keys]
        newest = merged.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("v")).select(*keys, "v.*")
        newest.select(*batch.columns).write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")
        for old_id in written[:-1]:
            remove_own_folder(spark, f"{table_path}/batch={old_id}")
        written[:] = [*written[-1:], batch_id]

    return (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )


def versions(spark: SparkSession, table_path: str) -> list[int]:
    """Batches whose version of the totals is complete, in order."""
    found = (n for n in folder_names(spark, table_path) if n.startswith("batch="))
    return sorted(int(n[6:]) for n in found if "_SUCCESS" in folder_names(spark, f"{table_path}/{n}"))


def current_totals(spark: SparkSession, table_path: str, schema: str) -> DataFrame:
    """The newest version of a totals table: one row per key."""
    done = versions(spark, table_path)
    return spark.read.schema(schema).parquet(f"{table_path}/batch={done[-1]}") if done else spark.createDataFrame([], schema)
