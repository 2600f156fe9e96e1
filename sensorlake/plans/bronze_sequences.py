"""Per-sensor sequence analytics over Bronze: sessions, gaps, deltas, stuck runs,
moving averages and a regular one-minute grid.

Every report walks each sensor's readings in event-time order.  The walk is done
with the chunked scans of :mod:`sensorlake.operators.sequence`: a sensor with more
readings than one task should hold is cut into time slices whose windows run in
parallel and hand their boundary values on through small per-slice summaries, so a
sensor with a large share of all readings is processed by many tasks, not one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.time import exact_seconds, seconds_between
from sensorlake.operators.sequence import with_previous, with_runs
from sensorlake.plans.common import lake, valid
from sensorlake.sources.tables import BRONZE_READINGS

# Length of the time slices of the moving average's windows, in seconds.
CHUNK_SECONDS = 3600


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return lake(spark, root, BRONZE_READINGS)


def sessions_report(bronze: DataFrame, gap_seconds: int = 600) -> DataFrame:
    times = bronze.groupBy("sensor_id", "event_time").agg(F.count("*").alias("_n"))

    def starts(cur, prev):
        gap = exact_seconds(cur["event_time"], prev["event_time"])
        return prev["event_time"].isNull() | (gap > gap_seconds)

    numbered = with_runs(times, ["sensor_id"], "event_time", None, [], starts, "_session")
    return numbered.groupBy("sensor_id", "_session").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.sum("_n").alias("readings")).drop("_session")


def sensor_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Activity sessions per sensor, split by more than ten minutes of silence."""
    return sessions_report(_bronze(spark, root))


def gaps_report(bronze: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    times = bronze.select("sensor_id", "event_time").distinct()
    prev = with_previous(times, ["sensor_id"], "event_time", None)
    gap = exact_seconds(F.col("event_time"), F.col("prev_event_time"))
    return (prev.where(gap > gap_seconds)
            .select("sensor_id", F.col("prev_event_time").alias("gap_start"),
                    F.col("event_time").alias("gap_end"),
                    seconds_between(F.col("event_time"), F.col("prev_event_time")).alias("gap_seconds")))


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Periods over 30 minutes between consecutive readings of a sensor."""
    return gaps_report(_bronze(spark, root))


def deltas_report(bronze: DataFrame) -> DataFrame:
    per_time = bronze.groupBy("sensor_id", "event_time").agg(F.avg(valid("temperature")).alias("temperature"))
    prev = with_previous(per_time, ["sensor_id"], "event_time", None, carry=["temperature"])
    return prev.select(
        "sensor_id", "event_time", "temperature", "prev_event_time",
        (F.col("temperature") - F.col("prev_temperature")).alias("delta_temperature"),
        seconds_between(F.col("event_time"), F.col("prev_event_time")).alias("delta_seconds"))


def reading_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Change in temperature since each sensor's previous reading time."""
    return deltas_report(_bronze(spark, root))


def stuck_report(bronze: DataFrame, min_readings: int = 10) -> DataFrame:
    t = valid("temperature")
    per_time = bronze.groupBy("sensor_id", "event_time").agg(
        F.count("*").alias("_n"), F.count(t).alias("_nv"), F.min(t).alias("_lo"), F.max(t).alias("_hi"))
    single = per_time.select(
        "sensor_id", "event_time",
        F.when((F.col("_n") == F.col("_nv")) & (F.col("_lo") == F.col("_hi")), F.col("_lo")).alias("_single"))

    def starts(cur, prev):
        return cur["_single"].isNull() | prev["_single"].isNull() | (cur["_single"] != prev["_single"])

    runs = with_runs(single, ["sensor_id"], "event_time", None, ["_single"], starts, "_run")
    return (runs.where(F.col("_single").isNotNull())
            .groupBy("sensor_id", "_run").agg(
                F.min("event_time").alias("run_start"), F.max("event_time").alias("run_end"),
                F.count("*").alias("readings"), F.min("_single").alias("temperature"))
            .where(F.col("readings") >= min_readings).drop("_run"))


def stuck_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Runs of at least ten consecutive reading times with the very same temperature."""
    return stuck_report(_bronze(spark, root))


def moving_average_report(bronze: DataFrame, window_seconds: int = 900,
                          chunk_seconds: int = CHUNK_SECONDS) -> DataFrame:
    """Trailing mean over [t - window, t] per sensor, ties on t included.

    Each (sensor, time) is reduced to a sum and a count first.  A row in the last
    ``window_seconds`` of its hour is also copied into the next hour as context, so a
    range window per (sensor, hour) sees everything it needs.
    """
    if window_seconds > chunk_seconds:
        raise ValueError("window_seconds must not exceed chunk_seconds")
    t = valid("temperature")
    per_time = bronze.groupBy("sensor_id", "event_time").agg(F.sum(t).alias("_s"), F.count(t).alias("_c"))
    us = F.unix_micros("event_time")
    chunk_us = chunk_seconds * 1_000_000
    chunk = F.floor(us / F.lit(chunk_us)).cast("long")
    own = per_time.select("*", us.alias("_us"), chunk.alias("_chunk"), F.lit(False).alias("_context"))
    context = (own.where(F.col("_us") >= (F.col("_chunk") + 1) * chunk_us - window_seconds * 1_000_000)
               .withColumn("_chunk", F.col("_chunk") + 1).withColumn("_context", F.lit(True)))
    w = (Window.partitionBy("sensor_id", "_chunk").orderBy("_us")
         .rangeBetween(-window_seconds * 1_000_000, 0))
    count = F.sum("_c").over(w)
    averaged = (own.unionByName(context)
                .select("sensor_id", "event_time", "_context",
                        F.when(count > 0, F.sum("_s").over(w) / count).alias("moving_avg"))
                .where(~F.col("_context")).drop("_context"))
    rows = bronze.select("sensor_id", "event_time", "ingest_time", "temperature")
    return rows.join(averaged, ["sensor_id", "event_time"]).select(
        "sensor_id", "event_time", "ingest_time", "temperature", "moving_avg")


def moving_average_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its sensor's mean temperature over the preceding 15 minutes."""
    return moving_average_report(_bronze(spark, root))


def minute_grid_report(bronze: DataFrame) -> DataFrame:
    """One row per sensor and minute from its first to its last reading minute.

    One scan runs on the minutes that have readings only: the previous such minute
    and the last known mean before each.  Each of those rows then emits
    itself plus the empty minutes between the previous reading minute and itself,
    filled with the value known before the gap.  The full grid is produced by an
    explode at the end, without being shuffled.
    """
    minute = F.date_trunc("minute", "event_time")
    per_minute = bronze.groupBy("sensor_id", minute.alias("minute")).agg(
        F.avg(valid("temperature")).alias("_mean"), F.count("*").alias("readings"))
    linked = with_previous(per_minute, ["sensor_id"], "minute", None, last_known=["_mean"])
    linked = (linked.withColumn("prev__known", F.col("prev_known__mean"))
              .withColumn("_known", F.coalesce(F.col("_mean"), F.col("prev_known__mean"))))
    one_minute = F.expr("INTERVAL 1 MINUTE")
    one_day = F.expr("INTERVAL 1 DAY")
    # A gap of years becomes one row per day first, so no row holds all its minutes.
    gap = F.when(F.col("prev_minute") < F.col("minute") - one_minute,
                 F.sequence(F.col("prev_minute") + one_minute, F.col("minute") - one_minute, one_day))
    starts = F.concat(F.coalesce(gap, F.array().cast("array<timestamp>")), F.array(F.col("minute")))
    kept = ["sensor_id", "minute", "_mean", "_known", "prev__known", "readings"]
    last = F.least(F.col("_from") + one_day, F.col("minute")) - one_minute
    minutes = F.when(F.col("_from") == F.col("minute"), F.array("_from")).otherwise(F.sequence("_from", last, one_minute))
    exploded = linked.select(*kept, F.explode(starts).alias("_from")).select(*kept, F.explode(minutes).alias("_m"))
    own = F.col("_m") == F.col("minute")
    return exploded.select(
        "sensor_id", F.col("_m").alias("minute"),
        F.when(own, F.col("_known")).otherwise(F.col("prev__known")).alias("temperature"),
        F.when(own, F.col("_mean").isNull()).otherwise(F.lit(True)).alias("filled"),
        F.when(own, F.col("readings")).otherwise(F.lit(0)).alias("readings"))


def minute_resample_ffill(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's temperature on a one-minute grid, last value carried forward."""
    return minute_grid_report(_bronze(spark, root))
