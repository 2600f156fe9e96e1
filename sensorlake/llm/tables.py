"""Reading the corpus tables, and keeping intermediate results."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from sensorlake.session import fresh_dir
from sensorlake.sinks import fs

_passing: ContextVar[list[str] | None] = ContextVar("passing", default=None)


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def keep(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` to a new table in the shared folder and reads it back.

    What follows neither repeats the work before it nor depends on the executors that
    did it, since every executor reads the shared folder.
    """
    path = f"{fresh_dir(df.sparkSession, label)}/table"
    if (passing_paths := _passing.get()) is not None:
        passing_paths.append(path)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_result(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """Keeps what ``make`` returns, and deletes the tables that it kept on the way."""
    paths: list[str] = []
    before = _passing.set(paths)
    try:
        result = make()
    finally:
        _passing.reset(before)
    kept = keep(result, label)
    for path in paths:
        fs.delete(result.sparkSession, path)
    return kept
