"""Measurements of all feeds in one long table: the wide readings of the landing files
and of the topic, and the narrow readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.common import lake
from sensorlake.plans.narrow_reports import kept_readings
from sensorlake.plans.topic_reports import curated_union_report
from sensorlake.session import fresh_dir
from sensorlake.sinks import tables as sink
from sensorlake.sources.tables import LANDING_LINES, NARROW_LINES, TOPIC_MESSAGES

MEASUREMENT = ["device_id", "type", "unit", "building", "floor", "event_time", "value", "day"]
# Measures of wide readings and their units.
WIDE_UNITS = {"temperature": "°C", "humidity": "%"}


def wide_measurements(readings: DataFrame) -> DataFrame:
    """One row for each measure of a wide reading."""
    measures = F.array(*[F.struct(F.lit(name).alias("type"), F.lit(unit).alias("unit"), F.col(name).alias("value"))
                         for name, unit in WIDE_UNITS.items()])
    return (readings.select("source", F.col("sensor_id").alias("device_id"), "event_time", "day", F.inline(measures))
            .withColumns({"building": F.lit(None).cast("string"), "floor": F.lit(None).cast("int")}))


def unified_report(lines: DataFrame, envelope: DataFrame, narrow_lines: DataFrame) -> DataFrame:
    """Distinct measurements, with how often each feed holds them."""
    wide = wide_measurements(curated_union_report(lines, envelope))
    narrow = kept_readings(narrow_lines).withColumn("source", F.lit("narrow"))
    measured = wide.select("source", *MEASUREMENT).unionByName(narrow.select("source", *MEASUREMENT))
    return measured.where(F.col("value").isNotNull()).groupBy(*MEASUREMENT).agg(
        *[F.count_if(F.col("source") == feed).alias(f"from_{feed}") for feed in ("files", "topic", "narrow")])


def unified_measurements(spark: SparkSession, root: str) -> DataFrame:
    """All three feeds' measurements, written as one table and read back."""
    found = unified_report(lake(spark, root, LANDING_LINES), lake(spark, root, TOPIC_MESSAGES),
                           lake(spark, root, NARROW_LINES))
    path = fresh_dir(spark, "unified_measurements") + "/table"
    sink.create(found, path)
    return spark.read.schema(found.schema).parquet(path)
