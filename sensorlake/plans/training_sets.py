"""Training tables whose features use only what was known at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import seconds_between
from sensorlake.plans.common import lake
from sensorlake.session import fresh_dir
from sensorlake.sinks import tables as sink
from sensorlake.sources.tables import BRONZE_READINGS

PLAUSIBLE = (-40, 85)


def forecast_rows(bronze: DataFrame) -> DataFrame:
    """A row per sensor and hour with readings: their mean temperature, and features from
    the rows that had both happened and arrived before that hour.

    Readings count at the full hours from their arrival until a day after their time, so
    they are first added up by hour and arrival, and only these few sums are spread over
    the hours at which they count.
    """
    sensor, hour, day = "sensor_id", F.expr("INTERVAL 1 HOUR"), F.expr("INTERVAL 24 HOURS")
    rows = bronze.where(F.col("temperature").between(*PLAUSIBLE)).select(
        sensor, "event_time", "temperature", F.date_trunc("hour", "event_time").alias("_hour"),
        # The first full hour after both times.
        (F.date_trunc("hour", F.greatest("event_time", "ingest_time")) + hour).alias("cutoff"))
    sums = rows.groupBy(sensor, "_hour", "cutoff").agg(
        F.count("*").alias("_n"), F.sum("temperature").alias("_sum"),
        F.max(F.struct("event_time", "temperature")).alias("_last"))

    # A sensor has few such sums, however many readings it sends.  They go to one place, and
    # only there are they spread over the hours: the one they are the target of, the one at
    # which they have arrived, and all at which they count as recent.
    arrived, until = F.col("_arrived"), F.col("_hour") + day
    later = F.when(arrived <= until, F.sequence(arrived, until, hour)).otherwise(F.array(arrived))
    spread = sums.withColumnRenamed("cutoff", "_arrived").repartition(sensor).select(
        "*", F.explode(F.concat(F.array("_hour"), later)).alias("cutoff"))
    own, new = F.col("cutoff") == F.col("_hour"), F.col("cutoff") == arrived
    recent, yesterday = F.col("cutoff").between(arrived, until), (F.col("cutoff") == until) & (arrived <= until)

    def count(where: Column) -> Column:
        return F.sum(F.when(where, F.col("_n")))

    def mean(where: Column) -> Column:
        return F.sum(F.when(where, F.col("_sum"))) / count(where)

    # Sums of different hours never share an event time, so the latest one is unique here.
    last_time = F.when(new, F.col("_last.event_time"))
    hours = spread.groupBy(sensor, "cutoff").agg(
        mean(own).alias("target"), F.coalesce(count(recent), F.lit(0)).alias("readings_24h"), mean(recent).alias("avg_24h"),
        mean(yesterday).alias("same_hour_yesterday"), F.max(last_time).alias("event_time"),
        F.max_by("_last.temperature", last_time).alias("temperature"))
    # The latest reading of all that had arrived by then.
    latest = F.max(F.when(F.col("event_time").isNotNull(), F.struct("event_time", "temperature"))).over(
        Window.partitionBy(sensor).orderBy("cutoff"))
    return hours.withColumn("_last", latest).where(F.col("target").isNotNull()).select(
        sensor, "cutoff", "target", F.col("_last.temperature").alias("last_temperature"),
        seconds_between(F.col("cutoff"), F.col("_last.event_time")).alias("last_age_seconds"),
        "readings_24h", "avg_24h", "same_hour_yesterday")


def forecast_training_set(spark: SparkSession, root: str) -> DataFrame:
    """The training table for hourly temperature forecasts, written and read back."""
    rows, target = forecast_rows(lake(spark, root, BRONZE_READINGS)), fresh_dir(spark, "forecast_training_set") + "/table"
    sink.create(rows, target)
    return sink.read_back(spark, target, rows.schema)
