"""Reports over the Bronze table: counts, statistics, quantiles and rankings.

All of them are aggregations that Spark computes partially on each executor before
the shuffle (map-side combine), so a sensor or a day with a large share of the rows
costs no more than any other.  Where a report needs per-row context (z-scores,
imputation), the per-group statistics are aggregated first and joined back; adaptive
execution broadcasts that side when it measures small and splits skewed partitions
otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.text import normalize_id
from sensorlake.functions.time import exact_seconds, seconds_between
from sensorlake.operators.ranking import exact_median, top_k
from sensorlake.plans.common import lake, valid
from sensorlake.sources.tables import BRONZE_READINGS

# Quantile sketches: rank error at most 1/ACCURACY of the group's size.
QUANTILE_ACCURACY = 10_000
# Theta sketch size (log2 of nominal entries): exact up to 16384 distinct values,
# about 0.8% relative standard error beyond.
THETA_LG_K = 14
# Plausible ranges for measures, inclusive.
TEMPERATURE_RANGE = (-40.0, 85.0)
HUMIDITY_RANGE = (0.0, 100.0)
# Origin of the time axis for temperature trends.
TREND_ORIGIN = "2025-03-01 00:00:00"


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return lake(spark, root, BRONZE_READINGS)


# --- distributions -------------------------------------------------------------

def temperature_quantiles_report(bronze: DataFrame) -> DataFrame:
    t = valid("temperature")
    q = F.percentile_approx(t, [0.05, 0.5, 0.95], QUANTILE_ACCURACY)
    return (bronze.groupBy("sensor_id").agg(F.count(t).alias("values"), q.alias("q"))
            .select("sensor_id", "values", F.col("q")[0].alias("p05"),
                    F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")))


def temperature_quantiles_per_sensor(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per sensor."""
    return temperature_quantiles_report(_bronze(spark, root))


def daily_median_report(bronze: DataFrame) -> DataFrame:
    days = bronze.select("day").distinct()
    medians = exact_median(bronze.select("day", valid("temperature").alias("t")), ["day"], "t")
    return (days.join(medians, "day", "left")
            .select("day", F.coalesce(F.col("values"), F.lit(0)).alias("values"),
                    F.col("median").alias("median_temperature")))


def daily_median_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Exact median temperature per day (NULL and NaN ignored)."""
    return daily_median_report(_bronze(spark, root))


def ingest_latency_report(bronze: DataFrame) -> DataFrame:
    delay = exact_seconds(F.col("ingest_time"), F.col("event_time"))
    q = F.percentile_approx(delay, [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (bronze.groupBy("day").agg(F.count("*").alias("rows"), q.alias("q"))
            .select("day", "rows", F.col("q")[0].alias("p50_seconds"),
                    F.col("q")[1].alias("p95_seconds"), F.col("q")[2].alias("p99_seconds")))


def ingest_latency_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile of ingestion delay per day."""
    return ingest_latency_report(_bronze(spark, root))


# --- rankings ------------------------------------------------------------------

def top_sensors_report(bronze: DataFrame, k: int = 5) -> DataFrame:
    counts = bronze.groupBy("day", "sensor_id").agg(F.count("*").alias("rows"))
    ranked = top_k(counts, ["day"], [F.col("rows").desc(), F.col("sensor_id").asc()], k)
    return ranked.select("day", F.col("rank").cast("int"), "sensor_id", "rows")


def top_sensors_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The five sensors with the most rows on each day."""
    return top_sensors_report(_bronze(spark, root))


def hottest_readings_report(bronze: DataFrame, k: int = 3) -> DataFrame:
    rows = (bronze.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
            .select("day", "sensor_id", "temperature", "event_time", "ingest_time"))
    order = [F.col("temperature").desc(), F.col("sensor_id").asc(),
             F.col("event_time").asc(), F.col("ingest_time").asc()]
    ranked = top_k(rows, ["day"], order, k)
    return ranked.select("day", F.col("rank").cast("int"), "sensor_id", "temperature",
                         "event_time", "ingest_time")


def hottest_readings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The three highest temperature readings of each day."""
    return hottest_readings_report(_bronze(spark, root))


def heavy_hitters_report(bronze: DataFrame, share: float = 0.01) -> DataFrame:
    total = bronze.select(F.count("*")).scalar()
    counts = bronze.groupBy("sensor_id").agg(F.count("*").alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(share) * total)


def heavy_hitter_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors sending at least one percent of all rows, with their counts.

    Counts are exact: a per-sensor count is a partial aggregation whose output is one
    row per sensor, and the total is a scalar subquery, so nothing is sampled.
    """
    return heavy_hitters_report(_bronze(spark, root))


# --- per-sensor statistics -----------------------------------------------------

def zscore_report(bronze: DataFrame, threshold: float = 3.0) -> DataFrame:
    t = valid("temperature")
    stats = bronze.groupBy("sensor_id").agg(F.avg(t).alias("mean"), F.stddev_pop(t).alias("stddev"))
    rows = bronze.where(F.col("temperature").isNotNull() & ~F.isnan("temperature"))
    joined = rows.join(stats, "sensor_id")
    z = (F.col("temperature") - F.col("mean")) / F.col("stddev")
    return (joined.where((F.col("stddev") > 0)
                         & (F.abs(F.col("temperature") - F.col("mean")) > threshold * F.col("stddev")))
            .select("sensor_id", "event_time", "ingest_time", "temperature", "mean", "stddev",
                    z.alias("zscore")))


def zscore_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings more than three population standard deviations from their sensor's
    mean temperature."""
    return zscore_report(_bronze(spark, root))


def correlation_report(bronze: DataFrame) -> DataFrame:
    both = (F.col("temperature").isNotNull() & ~F.isnan("temperature")
            & F.col("humidity").isNotNull() & ~F.isnan("humidity"))
    t = F.when(both, F.col("temperature"))
    h = F.when(both, F.col("humidity"))
    agg = bronze.groupBy("sensor_id").agg(
        F.count(t).alias("pairs"), F.corr(t, h).alias("_r"),
        F.var_pop(t).alias("_vt"), F.var_pop(h).alias("_vh"))
    ok = (F.col("pairs") >= 2) & (F.col("_vt") > 0) & (F.col("_vh") > 0)
    return agg.select("sensor_id", "pairs", F.when(ok, F.col("_r")).alias("correlation"))


def temp_humidity_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of temperature and humidity per sensor."""
    return correlation_report(_bronze(spark, root))


def trend_report(bronze: DataFrame, origin: str = TREND_ORIGIN) -> DataFrame:
    y = valid("temperature")
    x = F.when(y.isNotNull(), (F.unix_micros("event_time") - F.unix_micros(F.to_timestamp(F.lit(origin))))
               / F.lit(86_400_000_000.0))
    agg = bronze.groupBy("sensor_id").agg(
        F.count(y).alias("points"), F.regr_slope(y, x).alias("_slope"),
        F.regr_intercept(y, x).alias("_intercept"), F.var_pop(x).alias("_vx"))
    ok = F.col("_vx") > 0
    return agg.select("sensor_id", "points", F.when(ok, F.col("_slope")).alias("slope_per_day"),
                      F.when(ok, F.col("_intercept")).alias("intercept"))


def temperature_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares temperature trend per sensor, in degrees per day."""
    return trend_report(_bronze(spark, root))


def sensor_summary_report(bronze: DataFrame) -> DataFrame:
    t, h = valid("temperature"), valid("humidity")
    return bronze.groupBy("sensor_id").agg(
        F.count("*").alias("rows"),
        F.min("event_time").alias("first_event_time"), F.max("event_time").alias("last_event_time"),
        F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
        F.avg(t).alias("avg_temperature"),
        F.min(h).alias("min_humidity"), F.max(h).alias("max_humidity"), F.avg(h).alias("avg_humidity"))


def sensor_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor: rows, first and last event time, min/max/mean of each measure."""
    return sensor_summary_report(_bronze(spark, root))


def silent_sensors_report(bronze: DataFrame, silence_seconds: int = 21_600) -> DataFrame:
    newest = bronze.select(F.max("event_time")).scalar()
    last = bronze.groupBy("sensor_id").agg(F.max("event_time").alias("last_event_time"))
    return last.where(exact_seconds(newest, F.col("last_event_time")) > silence_seconds).select(
        "sensor_id", "last_event_time", seconds_between(newest, F.col("last_event_time")).alias("silent_seconds"))


def silent_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Sensors whose latest reading is over six hours older than the newest one."""
    return silent_sensors_report(_bronze(spark, root))


def sensor_id_variants_report(bronze: DataFrame) -> DataFrame:
    ids = (bronze.groupBy("sensor_id").agg(F.count("*").alias("rows"))
           .withColumn("normalized_id", normalize_id(F.col("sensor_id"))))
    shared = (ids.groupBy("normalized_id").agg(F.count("*").alias("_variants"))
              .where(F.col("_variants") > 1))
    return ids.join(shared, "normalized_id", "left_semi").select("normalized_id", "sensor_id", "rows")


def sensor_id_variants(spark: SparkSession, root: str) -> DataFrame:
    """Sensor ids that differ only by surrounding white space or letter case."""
    return sensor_id_variants_report(_bronze(spark, root))


def imputation_report(bronze: DataFrame) -> DataFrame:
    t = valid("temperature")
    hour = F.hour("event_time")
    profile = (bronze.groupBy("sensor_id", hour.alias("_hod")).agg(F.avg(t).alias("_profile")))
    rows = bronze.select("sensor_id", "event_time", "ingest_time", "temperature", hour.alias("_hod"))
    missing = F.col("temperature").isNull() | F.isnan("temperature")
    joined = rows.join(profile, ["sensor_id", "_hod"], "left")
    return joined.select("sensor_id", "event_time", "ingest_time",
                         F.when(missing, F.col("_profile")).otherwise(F.col("temperature")).alias("temperature"),
                         missing.alias("imputed"))


def temperature_imputation(spark: SparkSession, root: str) -> DataFrame:
    """Missing temperatures filled with the sensor's mean for that hour of day."""
    return imputation_report(_bronze(spark, root))


# --- per-day reports -----------------------------------------------------------

def quality_report_of(bronze: DataFrame) -> DataFrame:
    per_pair = bronze.groupBy("day", "sensor_id", "event_time").agg(
        F.count("*").alias("_n"),
        F.count_if(F.col("temperature").isNull()).alias("_nt"),
        F.count_if(F.col("humidity").isNull()).alias("_nh"))
    per_day = per_pair.groupBy("day").agg(
        F.sum("_n").alias("rows"), F.sum("_nt").alias("null_temperature"),
        F.sum("_nh").alias("null_humidity"), F.count("*").alias("_pairs"))
    return per_day.select("day", "rows", "null_temperature", "null_humidity",
                          (F.col("rows") - F.col("_pairs")).alias("duplicate_rows"))


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows, NULL measures and surplus copies of a (sensor, time) pair."""
    return quality_report_of(_bronze(spark, root))


def daily_active_report(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("day").agg(F.count_distinct("sensor_id").alias("sensors"),
                                     F.count("*").alias("rows"))


def daily_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Exact number of distinct sensors reporting on each day."""
    return daily_active_report(_bronze(spark, root))


def approx_daily_active_report(bronze: DataFrame, lg_k: int = THETA_LG_K) -> DataFrame:
    # Sketches skip empty strings, and "" is a sensor id of its own: prefix every id.
    sketch = F.theta_sketch_agg(F.concat(F.lit("#"), F.col("sensor_id")), lg_k)
    return bronze.groupBy("day").agg(F.theta_sketch_estimate(sketch).cast("long").alias("sensors_approx"),
                                     F.count("*").alias("rows"))


def approx_daily_active_sensors(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct sensors per day from mergeable theta sketches.

    A sketch keeps exact hashes until it fills, so days with fewer than 16384
    sensors are counted exactly; larger ones within about 1% relative error.  The
    sketches are combined map-side, so no sensor list is shuffled.
    """
    return approx_daily_active_report(_bronze(spark, root))


def new_sensors_report(bronze: DataFrame) -> DataFrame:
    pairs = bronze.select("day", "sensor_id").distinct()
    first = pairs.groupBy("sensor_id").agg(F.min("day").alias("day"))
    new = first.groupBy("day").agg(F.count("*").alias("new_sensors"))
    active = pairs.groupBy("day").agg(F.count("*").alias("active_sensors"))
    return (active.join(new, "day", "left")
            .select("day", F.coalesce("new_sensors", F.lit(0)).alias("new_sensors"), "active_sensors"))


def new_sensors_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Per day, sensors sending their first ever reading, and active sensors."""
    return new_sensors_report(_bronze(spark, root))


def late_arrivals_report(bronze: DataFrame, late_seconds: int = 3600) -> DataFrame:
    delay = seconds_between(F.col("ingest_time"), F.col("event_time"))
    return (bronze.select("day", delay.alias("_delay")).groupBy("day").agg(
        F.count("*").alias("rows"), F.count_if(F.col("_delay") > late_seconds).alias("late_rows"),
        F.count_if(F.col("_delay") < 0).alias("early_rows"), F.max("_delay").alias("max_delay_seconds")))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per day: rows over an hour late, rows ingested before their event time, and
    the worst delay."""
    return late_arrivals_report(_bronze(spark, root))


def restated_figures_report(bronze: DataFrame) -> DataFrame:
    published = F.col("ingest_time") < F.date_add("day", 1).cast("timestamp")
    t = valid("temperature")
    return (bronze.groupBy("day", "sensor_id").agg(
        F.count_if(published).alias("published_rows"), F.count("*").alias("current_rows"),
        F.avg(F.when(published, t)).alias("published_avg_temperature"), F.avg(t).alias("current_avg_temperature"))
        .where("published_rows < current_rows"))


def restated_daily_figures(spark: SparkSession, root: str) -> DataFrame:
    """Daily sensor figures with readings that came after the day was published, at the
    midnight that ends it: row counts and mean temperatures then and now."""
    return restated_figures_report(_bronze(spark, root))


def out_of_range_report(bronze: DataFrame) -> DataFrame:
    t, h = F.col("temperature"), F.col("humidity")
    bad_t = t.isNotNull() & (F.isnan(t) | (t < TEMPERATURE_RANGE[0]) | (t > TEMPERATURE_RANGE[1]))
    bad_h = h.isNotNull() & (F.isnan(h) | (h < HUMIDITY_RANGE[0]) | (h > HUMIDITY_RANGE[1]))
    reason = (F.when(bad_t & bad_h, "both").when(bad_t, "temperature").when(bad_h, "humidity"))
    return bronze.where(bad_t | bad_h).select(*bronze.columns, reason.alias("reason"))


def out_of_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Rows with a physically implausible temperature or humidity."""
    return out_of_range_report(_bronze(spark, root))


def ingest_batch_report(bronze: DataFrame) -> DataFrame:
    return bronze.groupBy("ingest_time").agg(
        F.count("*").alias("rows"), F.count_distinct("sensor_id").alias("sensors"),
        F.min("event_time").alias("min_event_time"), F.max("event_time").alias("max_event_time"))


def ingest_batch_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Per micro-batch (one ingest time): rows, sensors and event-time span."""
    return ingest_batch_report(_bronze(spark, root))


def sample_report(bronze: DataFrame, fraction: float = 0.01, seed: int = 20250301) -> DataFrame:
    """Rows of a table read from Parquet files, drawn by a hash of the seed and their place
    in their file."""
    drawn = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index"), F.lit(1_000_000))
    return bronze.where(drawn < round(fraction * 1_000_000))


def sample_readings_per_day(spark: SparkSession, root: str) -> DataFrame:
    """A seeded Bernoulli sample: each row kept independently with probability 1%.

    The same input files and seed give the same sample, however Spark splits the files;
    every day is sampled at the same rate.
    """
    return sample_report(_bronze(spark, root))


# --- time windows and rollups ----------------------------------------------------

def hourly_stats_report(bronze: DataFrame) -> DataFrame:
    t, h = valid("temperature"), valid("humidity")
    return (bronze.groupBy("sensor_id", F.window("event_time", "1 hour").alias("w")).agg(
        F.count("*").alias("rows"), F.avg(t).alias("avg_temperature"),
        F.min(t).alias("min_temperature"), F.max(t).alias("max_temperature"),
        F.avg(h).alias("avg_humidity"))
        .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "rows", "avg_temperature", "min_temperature", "max_temperature", "avg_humidity"))


def hourly_sensor_stats(spark: SparkSession, root: str) -> DataFrame:
    """Gold table: per sensor and event hour, row count and measure statistics."""
    return hourly_stats_report(_bronze(spark, root))


def sliding_window_report(bronze: DataFrame, length: str = "15 minutes", slide: str = "5 minutes") -> DataFrame:
    """``length`` is a multiple of ``slide``, so readings of one slide share their windows:
    they are added up first, and only these sums are spread over the windows."""
    t = valid("temperature")
    slots = bronze.groupBy("sensor_id", F.window("event_time", slide)["start"].alias("_slot")).agg(
        F.count("*").alias("_n"), F.count(t).alias("_measured"), F.sum(t).alias("_total"))
    return (slots.groupBy("sensor_id", F.window("_slot", length, slide).alias("w"))
            .agg(F.sum("_n").alias("rows"), F.try_divide(F.sum("_total"), F.sum("_measured")).alias("avg_temperature"))
            .select("sensor_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "rows", "avg_temperature"))


def sliding_window_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per sensor over 15-minute windows sliding every 5 minutes."""
    return sliding_window_report(_bronze(spark, root))


def daily_rollup_report(bronze: DataFrame) -> DataFrame:
    t = valid("temperature")
    rolled = bronze.rollup("day", "sensor_id").agg(
        F.grouping_id().alias("_g"), F.count("*").alias("rows"), F.avg(t).alias("avg_temperature"))
    level = F.when(F.col("_g") == 0, "sensor").when(F.col("_g") == 1, "day").otherwise("all")
    return rolled.select(level.alias("level"), "day", "sensor_id", "rows", "avg_temperature")


def daily_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and mean temperature per (day, sensor), per day and overall."""
    return daily_rollup_report(_bronze(spark, root))


def coverage_report(bronze: DataFrame, slot_minutes: int = 5) -> DataFrame:
    slot = F.floor(F.unix_seconds("event_time") / F.lit(slot_minutes * 60))
    per_day = 24 * 60 // slot_minutes
    slots = bronze.select("sensor_id", "day", slot.alias("_slot")).distinct()
    return (slots.groupBy("sensor_id", "day").agg(F.count("*").alias("slots"))
            .select("sensor_id", "day", "slots", (F.col("slots") / F.lit(float(per_day))).alias("coverage")))


def sensor_day_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per sensor and day: five-minute slots (of 288) holding at least one reading,
    and that share of the day."""
    return coverage_report(_bronze(spark, root))
