"""Publishing results.

`publish_orc_table` replaces a whole table in one step: the new rows are
written to a fresh version folder that no reader knows about, and only when
that write has committed is the table pointed at it with a single catalog
change. A run that fails or is stopped before the switch leaves the previous
table as it was, and readers see either the whole old table or the whole new
one. Earlier version folders stay in place for readers that are still
scanning them; removing them is a retention task of the storage owner.

`replace_day_partitions` overwrites only the day partitions present in its
input (dynamic partition overwrite) and leaves all other days untouched.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame

_SAFE = re.compile(r"[^A-Za-z0-9_]+")


def publish_orc_table(df: DataFrame, table: str, location_root: str) -> str:
    """Overwrite catalog table `table` with `df` as ORC, replaced atomically.

    Returns the version folder that now holds the table.
    """
    spark = df.sparkSession
    exists = spark.catalog.tableExists(table)
    if exists:
        _require_same_definition(df, table)
    folder = _SAFE.sub("_", table)
    version = f"v-{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    target = f"{location_root.rstrip('/')}/{folder}/{version}"
    df.write.format("orc").mode("errorifexists").save(target)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{target}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.catalog.createTable(table, path=target, source="orc")
    return target


def _require_same_definition(df: DataFrame, table: str) -> None:
    """Only the location of an existing table is changed, so its format and columns must already be those of `df`."""
    spark = df.sparkSession
    told = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    provider = (told.get("Provider") or "").lower()
    if provider != "orc":
        raise ValueError(f"table {table} is stored as {provider or 'a view'}, not as ORC: drop it or publish under another name")
    columns = spark.table(table).dtypes
    if columns != df.dtypes:
        raise ValueError(f"table {table} has the columns {columns}, not {df.dtypes}")


def replace_day_partitions(df: DataFrame, path: str, day_col: str = "dt") -> None:
    """Overwrite the `day_col` partitions of the table at `path` found in `df`."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
