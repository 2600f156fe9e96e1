"""Moments at which a sensor's temperature level shifts and stays shifted.

Each reading is compared with what the sensor usually shows at that hour of the day.
Differences beyond a slack add up, one sum for each direction, and a sum above the limit
is a shift.  Everything is counted in hundredths of a degree, so sums are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.sequence import CHUNK_ROWS, with_floored_sums
from sensorlake.plans.common import lake
from sensorlake.sources.tables import BRONZE_READINGS

PLAUSIBLE = (-40, 85)
SLACK, LIMIT = 50, 500


def shift_points_report(bronze: DataFrame, slack: int = SLACK, limit: int = LIMIT, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """A row each time a sensor's sum rises above ``limit``, with the reading at which the
    shift began.  Sensors with more than ``chunk_rows`` readings are worked on in slices."""
    readings = (bronze.where(F.col("temperature").between(*PLAUSIBLE)).groupBy("sensor_id", "event_time")
                .agg(F.round(F.max("temperature") * 100).cast("long").alias("_x"))
                .withColumn("_hour", F.hour("event_time")))
    # A group holds at most 12,501 different values, however many readings it has.
    usual = readings.groupBy("sensor_id", "_hour").agg(
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _x)").cast("long").alias("_usual"))
    moved = F.col("_x") - F.col("_usual")
    steps = readings.join(usual, ["sensor_id", "_hour"]).select(
        "sensor_id", "event_time", (moved - slack).alias("up"), (-moved - slack).alias("down"))
    sums = with_floored_sums(steps, ["sensor_id"], "event_time", None, ["up", "down"], chunk_rows)
    shifts = F.array(*[F.when((F.col(f"{d}_before") <= limit) & (F.col(f"{d}_sum") > limit), F.struct(
        F.lit(d).alias("direction"), F.col(f"{d}_since").alias("shift_start"))) for d in ("up", "down")])
    found = sums.select("sensor_id", F.explode(F.array_compact(shifts)).alias("_s"), F.col("event_time").alias("detected_at"))
    return found.select("sensor_id", "_s.direction", "_s.shift_start", "detected_at")


def temperature_shift_points(spark: SparkSession, root: str) -> DataFrame:
    """Lasting shifts of every sensor's temperature, with their direction and beginning."""
    return shift_points_report(lake(spark, root, BRONZE_READINGS))
