"""Shared helpers for the batch plans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.session import configure
from sensorlake.sources.tables import read_table


def lake(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one lake table after applying the session settings the jobs expect."""
    configure(spark)
    return read_table(spark, root, name)


def valid(c: Column | str) -> Column:
    """A measure that is neither NULL nor NaN, else NULL (so aggregates skip it)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)
