"""Batch reads of the lake's tables.

A lake root holds one table per name, stored as ``<root>/<name>.parquet`` (a file or
a folder of files).  Other formats, such as Delta, are read from ``<root>/<name>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LANDING_LINES = "landing_lines"
TOPIC_MESSAGES = "topic_messages"
BRONZE_READINGS = "bronze_readings"
NARROW_LINES = "narrow_lines"
REPLAY_STARTS = "replay_starts"
SILVER_BATCHES = "silver_batches"


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    root = root.rstrip("/")
    return f"{root}/{name}.parquet" if fmt == "parquet" else f"{root}/{name}"


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Latest snapshot of a lake table."""
    return spark.read.format(fmt).load(table_path(root, name, fmt))


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet",
               schema: StructType | None = None) -> DataFrame:
    """Latest snapshot of the table stored at ``path``."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)
