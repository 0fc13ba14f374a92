"""Sources and sinks: the five catalog tables in, the published table out."""

from brand_affinity.sources.tables import SourceTables, read_catalog_tables, read_parquet_tables
from brand_affinity.sources.sinks import publish_orc_table, replace_day_partitions

__all__ = [
    "SourceTables",
    "publish_orc_table",
    "read_catalog_tables",
    "read_parquet_tables",
    "replace_day_partitions",
]
