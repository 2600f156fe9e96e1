"""A store of small hourly summaries from which temperature quantiles of any period and
group of sensors follow.

A summary is a KLL sketch: a bounded number of readings, which keep their ranks when
sketches are merged.  The store is partitioned by day, so new readings touch only the days
they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.common import lake, valid
from sensorlake.session import fresh_dir
from sensorlake.sinks import fs
from sensorlake.sinks import tables as sink
from sensorlake.sources.tables import BRONZE_READINGS

STORE = "sensor_id string, hour timestamp, values long, summary binary, day date"
# Ranks are off by less than half a percent of the readings.
SKETCH_SIZE = 800
QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def summaries(readings: DataFrame) -> DataFrame:
    """A summary for each sensor and hour with temperatures; NULL and NaN don't count."""
    counted = readings.select("sensor_id", F.date_trunc("hour", "event_time").alias("hour"), valid("temperature").alias("_t"))
    return counted.where(F.col("_t").isNotNull()).groupBy("sensor_id", "hour").agg(
        F.count("*").alias("values"), F.kll_sketch_agg_double("_t", SKETCH_SIZE).alias("summary")).withColumn(
        "day", F.to_date("hour"))


def merged(rows: DataFrame, *groups: Column | str) -> DataFrame:
    return rows.groupBy(*groups).agg(F.sum("values").alias("values"),
                                     F.kll_merge_agg_double("summary", SKETCH_SIZE).alias("summary"))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORE).parquet(path)


def add_readings(spark: SparkSession, readings: DataFrame, path: str) -> DataFrame:
    """Summarise newly arrived readings and merge them into the store, which then has one
    row per sensor and hour again.  Readings must be given once each: the store can't tell
    that it has seen them."""
    new = summaries(readings)
    if fs.exists(spark, path):
        staged = f"{fresh_dir(spark, 'summaries')}/table"
        new.write.parquet(staged)
        new = spark.read.schema(STORE).parquet(staged)
        touched = read_store(spark, path).join(new.select("day").distinct(), "day", "left_semi")
        # Written apart first, as these partitions are both read and replaced.
        together = f"{fresh_dir(spark, 'summaries')}/table"
        merged(touched.unionByName(new), "sensor_id", "hour", "day").write.parquet(together)
        new = spark.read.schema(STORE).parquet(together)
    sink.replace_partitions(new, path, ["day"])
    return read_store(spark, path)


def quantiles(rows: DataFrame, *groups: Column | str) -> DataFrame:
    """Number of readings and quantiles of each group of summaries."""
    return merged(rows, *groups).select(
        "*", *[F.kll_sketch_get_quantile_double("summary", F.lit(q)).alias(name) for name, q in QUANTILES.items()]).drop("summary")


def quantile_store(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature quantiles of every sensor and of all together (sensor_id NULL),
    from a store of hourly summaries."""
    store = add_readings(spark, lake(spark, root, BRONZE_READINGS), fresh_dir(spark, "quantile_store") + "/store")
    return quantiles(store, "day", "sensor_id").unionByName(
        quantiles(store, "day").withColumn("sensor_id", F.lit(None).cast("string"))).select(
        "day", "sensor_id", "values", *QUANTILES)
