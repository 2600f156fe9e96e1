"""Reports over narrow-format readings (one measure per line, typed devices at a
building and floor), read from the ``narrow_lines`` snapshot of the narrow landing
folder under the narrow ingestion rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.time import seconds_between
from sensorlake.operators import records as R
from sensorlake.operators.sequence import islands, with_last_known
from sensorlake.plans.common import lake
from sensorlake.sources.tables import NARROW_LINES

# Expected unit of each known measurement type.
EXPECTED_UNITS = {"temperature": "°C", "humidity": "%", "co2": "ppm", "energy_consumption": "kWh"}
MEASUREMENT_TYPES = list(EXPECTED_UNITS)
# CO2 level above which a building floor is in alert, in ppm.
CO2_ALERT_PPM = 1000.0


def narrow_records_of(lines: DataFrame) -> DataFrame:
    """Record rows of the narrow file versions ingestion consumes."""
    return R.narrow_records(R.consumed_versions(lines))


def kept_readings(lines: DataFrame) -> DataFrame:
    """The rows narrow ingestion keeps (without its ingest time)."""
    return (narrow_records_of(lines).where(F.col("outcome") == R.ACCEPTED)
            .select("device_id", "building", "floor", "type", "value", "unit", "event_time",
                    F.to_date("event_time").alias("day")))


def _kept(spark: SparkSession, root: str) -> DataFrame:
    return kept_readings(lake(spark, root, NARROW_LINES))


def narrow_audit_report(lines: DataFrame) -> DataFrame:
    return R.count_outcomes(narrow_records_of(lines), R.NARROW_OUTCOMES)


def narrow_audit(spark: SparkSession, root: str) -> DataFrame:
    """Narrow records per outcome: malformed, missing_device_id, bad_timestamp,
    accepted (always four rows)."""
    return narrow_audit_report(lake(spark, root, NARROW_LINES))


def type_summary_report(kept: DataFrame) -> DataFrame:
    return kept.groupBy("type", "unit").agg(
        F.count("*").alias("rows"), F.count_distinct("device_id").alias("devices"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"), F.avg("value").alias("avg_value"))


def narrow_type_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per (type, unit) as sent: rows, devices and min/max/mean value."""
    return type_summary_report(_kept(spark, root))


def _expected_unit(type_col):
    expr = F.lit(None).cast("string")
    for t, u in EXPECTED_UNITS.items():
        expr = F.when(type_col == t, F.lit(u)).otherwise(expr)
    return expr


def unit_mismatch_report(kept: DataFrame) -> DataFrame:
    expected = _expected_unit(F.col("type"))
    known = F.col("type").isin(MEASUREMENT_TYPES)
    reason = (F.when(~known | F.col("type").isNull(), "type")
              .when(F.col("unit").isNull() | (F.col("unit") != expected), "unit"))
    return (kept.select("device_id", "event_time", "type", "unit", "value",
                        expected.alias("expected_unit"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def narrow_unit_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Narrow readings with an unknown type or a unit that does not fit the type."""
    return unit_mismatch_report(_kept(spark, root))


def hourly_pivot_report(kept: DataFrame) -> DataFrame:
    hour = F.date_trunc("hour", "event_time")
    means = [F.avg(F.when(F.col("type") == t, F.col("value"))).alias(t) for t in MEASUREMENT_TYPES]
    return kept.groupBy("building", "floor", hour.alias("hour")).agg(*means, F.count("*").alias("readings"))


def building_floor_hourly_pivot(spark: SparkSession, root: str) -> DataFrame:
    """One row per building, floor and hour with the mean of each measurement type."""
    return hourly_pivot_report(_kept(spark, root))


def cube_report(kept: DataFrame) -> DataFrame:
    return kept.cube("building", "floor", "type").agg(
        F.grouping_id().cast("int").alias("grouping"), F.count("*").alias("rows"),
        F.avg("value").alias("avg_value")).select("grouping", "building", "floor", "type", "rows", "avg_value")


def narrow_cube(spark: SparkSession, root: str) -> DataFrame:
    """Counts and mean values over every subset of building, floor and type."""
    return cube_report(_kept(spark, root))


def energy_totals_report(kept: DataFrame) -> DataFrame:
    energy = kept.where(F.col("type") == "energy_consumption")
    in_kwh = (F.col("unit") == "kWh") & F.col("value").isNotNull()
    return energy.groupBy("building", "day").agg(
        F.coalesce(F.sum(F.when(in_kwh, F.col("value"))), F.lit(0.0)).alias("kwh"),
        F.count_if(in_kwh).alias("readings"),
        F.count_if(F.col("unit").isNull() | (F.col("unit") != "kWh")).alias("other_unit_rows"))


def energy_daily_totals(spark: SparkSession, root: str) -> DataFrame:
    """Daily energy per building, summed over readings reported in kWh."""
    return energy_totals_report(_kept(spark, root))


def co2_episodes_report(kept: DataFrame, threshold: float = CO2_ALERT_PPM) -> DataFrame:
    co2 = kept.where((F.col("type") == "co2") & (F.col("unit") == "ppm") & F.col("value").isNotNull())
    levels = co2.groupBy("building", "floor", "event_time").agg(F.max("value").alias("level"))
    flagged = levels.withColumn("_break", F.col("level") <= threshold)
    numbered = islands(flagged, ["building", "floor"], "event_time", None, "_break", "_episode")
    return (numbered.where(~F.col("_break"))
            .groupBy("building", "floor", "_episode").agg(
                F.min("event_time").alias("episode_start"), F.max("event_time").alias("episode_end"),
                F.count("*").alias("readings"), F.max("level").alias("peak"))
            .drop("_episode"))


def co2_alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes where CO2 stayed above 1000 ppm on a building floor."""
    return co2_episodes_report(_kept(spark, root))


def floor_climate_report(kept: DataFrame) -> DataFrame:
    place, measures = ["building", "floor"], ["temperature", "humidity"]
    co2 = kept.where(F.col("type") == "co2").select("device_id", *place, "event_time", F.col("value").alias("co2"))
    times = kept.where(F.col("type").isin("co2", *measures)).dropna(subset=place).groupBy(*place, "event_time").agg(
        *[F.avg(F.when(F.col("type") == m, F.col("value"))).alias(m) for m in measures])
    for m in measures:
        times = times.withColumn(m, F.when(F.col(m).isNotNull(), F.struct(F.col("event_time").alias("at"), F.col(m).alias("value"))))
        times = with_last_known(times, place, "event_time", None, m, f"known_{m}")
    known = times.select(*place, "event_time", *[f"known_{m}" for m in measures])
    pairs = [c for m in measures for c in (
        F.col(f"known_{m}.value").alias(m),
        seconds_between(F.col("event_time"), F.col(f"known_{m}.at")).alias(f"{m}_age_seconds"))]
    return co2.join(known, [*place, "event_time"], "left").select("device_id", *place, "event_time", "co2", *pairs)


def co2_floor_climate(spark: SparkSession, root: str) -> DataFrame:
    """Each CO2 reading with the latest temperature and humidity known on its floor, and
    how old they were."""
    return floor_climate_report(_kept(spark, root))


def location_spread_report(kept: DataFrame) -> DataFrame:
    return kept.groupBy("device_id").agg(
        F.count("*").alias("readings"),
        F.count_distinct(F.struct("building", "floor")).alias("locations"),
        F.count_distinct("type").alias("types"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"))


def device_location_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per narrow device: readings, distinct locations and types, time span."""
    return location_spread_report(_kept(spark, root))


def device_coverage_report(kept: DataFrame, slot_minutes: int = 5) -> DataFrame:
    slot = F.floor(F.unix_seconds("event_time") / F.lit(slot_minutes * 60))
    per_day = 24 * 60 // slot_minutes
    slots = kept.select("device_id", "type", "day", slot.alias("_slot")).distinct()
    return (slots.groupBy("device_id", "type", "day").agg(F.count("*").alias("slots"))
            .select("device_id", "type", "day", "slots", (F.col("slots") / F.lit(float(per_day))).alias("coverage")))


def device_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per narrow device, measurement type and day: five-minute slots (of 288) with
    at least one kept reading, and that share of the day."""
    return device_coverage_report(_kept(spark, root))
