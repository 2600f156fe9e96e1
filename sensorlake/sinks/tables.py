"""Batch writes to lake tables.

The table format is a parameter: ``parquet`` by default, ``delta`` where the Delta
Lake connector is installed.  Parquet has no transaction log, so an overwrite is not
atomic and a key upsert is written as a new table version folder; Delta does both
in place with transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sensorlake.sinks import fs

# Rows per output file when rewriting tables: bounds file size without a count.
MAX_RECORDS_PER_FILE = 5_000_000


def overwrite(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a table's rows and its schema."""
    writer = df.write.format(fmt).mode("overwrite").option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def create(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Write a new table; fails when ``path`` already holds one."""
    writer = df.write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    writer = df.write.format(fmt).mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Overwrite only the partitions present in ``df``; others stay as they are.

    Rows are rebalanced on the partition columns first: adaptive execution splits a
    heavy partition into several tasks and merges light ones, so each task writes
    files of a sensible size.
    """
    balanced = df.hint("rebalance", *partition_by)
    (balanced.write.format(fmt).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_by).save(path))


def replace_range(df: DataFrame, path: str, column: str, values: list, fmt: str = "parquet") -> None:
    """Make the partitions of ``values`` hold exactly the rows of ``df``; values without
    rows end up empty, and other partitions stay as they are.

    Delta replaces the range in one transaction.  A dynamic overwrite of Parquet only
    touches partitions that get rows, so the others are overwritten with no rows.
    """
    if fmt == "delta":
        inside = f"{column} BETWEEN '{min(values)}' AND '{max(values)}'"
        df.write.format(fmt).mode("overwrite").option("replaceWhere", inside).partitionBy(column).save(path)
        return
    replace_partitions(df, path, [column], fmt)
    filled = {row[0] for row in df.select(column).distinct().collect()}
    for value in values:
        partition = f"{path}/{column}={value}"
        if value not in filled and fs.exists(df.sparkSession, partition):
            df.sparkSession.createDataFrame([], df.drop(column).schema).write.format(fmt).mode("overwrite").save(partition)


def rewrite_compact(df: DataFrame, path: str, partition_by: list[str], fmt: str = "parquet") -> None:
    """Write ``df`` as a new table of fewer, larger files partitioned by columns."""
    balanced = df.hint("rebalance", *partition_by)
    (balanced.write.format(fmt).mode("errorifexists")
     .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(*partition_by).save(path))


def read_back(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table written by these functions with its declared schema (partition
    columns keep their types and positions)."""
    return spark.read.format(fmt).schema(schema).load(path).select(*schema.fieldNames())


def _versions(spark: SparkSession, path: str, complete_only: bool = True) -> list[str]:
    """Version folders of a versioned table, oldest first.  A version counts once its
    write committed (Spark's ``_SUCCESS`` marker), so a write cut short by a lost
    job is never read."""
    names = sorted(d for d in fs.list_names(spark, path) if d.startswith("version="))
    if complete_only:
        names = [d for d in names if fs.exists(spark, f"{path}/{d}/_SUCCESS")]
    return names


def current_version(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """Latest version of a versioned Parquet table, or None when it has none yet."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return read_back(spark, f"{path}/{versions[-1]}", schema)


def write_new_version(df: DataFrame, path: str) -> str:
    """Write ``df`` as the next version of a versioned Parquet table; readers switch
    to it once it is complete.  Older versions are kept for readers still using
    them."""
    versions = _versions(df.sparkSession, path, complete_only=False)
    number = int(versions[-1].split("=")[1]) + 1 if versions else 1
    target = f"{path}/version={number:06d}"
    df.write.mode("errorifexists").parquet(target)
    return target
