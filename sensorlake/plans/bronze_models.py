"""Simple models trained on all Bronze readings.

- ``humidity_temperature_model``  one least-squares line, humidity from temperature
- ``sensor_profile_clusters``     k-means over per-sensor temperature/humidity profiles
- ``temperature_forecast``        next-24-hour forecast of each sensor's hourly mean
- ``reading_anomaly_model``       robust per-sensor scores, highest ones flagged

Training statistics are aggregations combined map-side, and per-row scoring is a
join of rows with per-sensor parameters; the only iterative part (k-means) runs on
one row per sensor with Spark ML's distributed implementation.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.common import lake, valid
from sensorlake.session import shared_dir
from sensorlake.sources.tables import BRONZE_READINGS

TEMPERATURE_RANGE = (-40.0, 85.0)
CLUSTERS = 4
SEED = 20250301
FORECAST_HOURS = 24
# Hours of recent history that set the forecast's starting level.
RECENT_HOURS = 24
# Origin of the hourly time axis of the forecast model.
HOUR_ORIGIN = "2025-03-01 00:00:00"
# Robust z-score above which a reading may be flagged, and the share flagged at most.
ANOMALY_Z = 3.5
ANOMALY_SHARE = 0.001
# Smallest spread used to scale deviations: the sensors' 0.1 unit resolution.
RESOLUTION = 0.1


def _bronze(spark: SparkSession, root: str) -> DataFrame:
    return lake(spark, root, BRONZE_READINGS)


def humidity_model_report(bronze: DataFrame) -> DataFrame:
    t, h = valid("temperature"), valid("humidity")
    ok = t.isNotNull() & h.isNotNull() & t.between(*TEMPERATURE_RANGE)
    x, y = F.when(ok, t), F.when(ok, h)
    fit = bronze.agg(F.count(x).alias("pairs"), F.regr_slope(y, x).alias("_slope"),
                     F.regr_intercept(y, x).alias("_intercept"), F.regr_r2(y, x).alias("_r2"),
                     F.var_pop(x).alias("_vx"))
    defined = F.col("_vx") > 0
    return fit.select("pairs", F.when(defined, F.col("_slope")).alias("slope"),
                      F.when(defined, F.col("_intercept")).alias("intercept"),
                      F.when(defined, F.col("_r2")).alias("r2"))


def humidity_temperature_model(spark: SparkSession, root: str) -> DataFrame:
    """One ordinary least-squares line humidity = intercept + slope * temperature,
    over readings with both measures valid and a plausible temperature."""
    return humidity_model_report(_bronze(spark, root))


def sensor_profiles(bronze: DataFrame) -> DataFrame:
    """Per sensor: rows and the mean and spread of each measure (NULL/NaN skipped)."""
    t, h = valid("temperature"), valid("humidity")
    return bronze.groupBy("sensor_id").agg(
        F.count("*").alias("rows"), F.avg(t).alias("avg_temperature"), F.avg(h).alias("avg_humidity"),
        F.stddev_pop(t).alias("std_temperature"), F.stddev_pop(h).alias("std_humidity"))


def clusters_report(bronze: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    # One row per sensor, read by the imputation, the scaler and every k-means
    # iteration: written once to the shared checkpoint folder instead of being
    # re-aggregated from Bronze each time.
    shared_dir(bronze.sparkSession)
    profiles = sensor_profiles(bronze).checkpoint(eager=True)
    features = ["avg_temperature", "avg_humidity", "std_temperature", "std_humidity"]
    means = profiles.agg(*[F.avg(c).alias(c) for c in features])
    filled = profiles.select("sensor_id", "rows", *[
        F.coalesce(F.col(c), means.select(F.coalesce(F.col(c), F.lit(0.0))).scalar()).alias(c) for c in features])
    vectors = VectorAssembler(inputCols=features, outputCol="_raw").transform(filled)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True) \
        .fit(vectors).transform(vectors)
    model = KMeans(k=k, seed=seed, maxIter=50, featuresCol="features", predictionCol="cluster").fit(scaled)
    assigned = model.transform(scaled)
    centres = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    own = F.element_at(centres, F.col("cluster") + 1)
    point = vector_to_array("features")
    distance = F.sqrt(F.aggregate(F.zip_with(point, own, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                                  lambda acc, v: acc + v))
    return assigned.select("sensor_id", F.col("cluster").cast("int"), "rows", *features,
                           distance.alias("distance"))


def sensor_profile_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Sensors grouped into four clusters by their standardized temperature and
    humidity profiles (k-means: repeated reassignment to the nearest centre)."""
    return clusters_report(_bronze(spark, root))


def hourly_means(bronze: DataFrame) -> DataFrame:
    """Each sensor's hourly mean of plausible temperatures, with the hour index
    since the origin.  Implausible readings (sensor faults) would dominate a mean."""
    t = valid("temperature")
    plausible = F.when(t.between(*TEMPERATURE_RANGE), t)
    hour = F.date_trunc("hour", "event_time")
    means = (bronze.groupBy("sensor_id", hour.alias("hour")).agg(F.avg(plausible).alias("mean"))
             .where(F.col("mean").isNotNull()))
    index = (F.unix_seconds("hour") - F.unix_seconds(F.to_timestamp(F.lit(HOUR_ORIGIN)))) / F.lit(3600.0)
    return means.withColumn("x", index)


def fit_forecast_model(history: DataFrame, recent_hours: int = RECENT_HOURS):
    """Per sensor: the daily cycle (mean deviation per hour of day), a linear trend
    of the de-seasonalized series and its recent level (mean over the sensor's last
    ``recent_hours`` hours).  Returns (per-sensor parameters, per-hour-of-day cycle)."""
    hod = F.hour("hour")
    overall = history.groupBy("sensor_id").agg(F.avg("mean").alias("_overall"), F.max("hour").alias("last_hour"),
                                               F.count("*").alias("history_hours"))
    cycle = (history.join(overall, "sensor_id")
             .groupBy("sensor_id", hod.alias("hod")).agg(F.avg(F.col("mean") - F.col("_overall")).alias("season")))
    flat = (history.withColumn("hod", hod).join(cycle, ["sensor_id", "hod"])
            .join(overall, "sensor_id")
            .select("sensor_id", "x", "hour", "last_hour", (F.col("mean") - F.col("season")).alias("_d")))
    recent = F.col("hour") > F.col("last_hour") - F.make_interval(hours=F.lit(recent_hours))
    params = flat.groupBy("sensor_id").agg(
        F.regr_slope("_d", "x").alias("_b"), F.var_pop("x").alias("_vx"),
        F.avg(F.when(recent, F.col("_d"))).alias("level"), F.max("x").alias("last_x"))
    params = params.join(overall, "sensor_id").select(
        "sensor_id", "last_hour", "history_hours", "level", "last_x",
        F.when(F.col("_vx") > 0, F.col("_b")).otherwise(F.lit(0.0)).alias("slope"))
    return params, cycle


def forecast(history: DataFrame, hours: int = FORECAST_HOURS) -> DataFrame:
    """Forecast = recent level + trend per hour ahead + the hour of day's cycle."""
    params, cycle = fit_forecast_model(history)
    steps = params.select("*", F.explode(F.sequence(F.lit(1), F.lit(hours))).alias("step"))
    ahead = steps.withColumn("forecast_hour", F.col("last_hour") + F.make_interval(hours=F.col("step"))) \
                 .withColumn("hod", F.hour("forecast_hour"))
    joined = ahead.join(cycle, ["sensor_id", "hod"], "left")
    value = F.col("level") + F.col("slope") * F.col("step") + F.coalesce(F.col("season"), F.lit(0.0))
    return joined.select("sensor_id", F.col("step").cast("int"), "forecast_hour",
                         value.alias("forecast_temperature"), "history_hours")


def forecast_report(bronze: DataFrame, hours: int = FORECAST_HOURS) -> DataFrame:
    return forecast(hourly_means(bronze), hours)


def temperature_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each sensor's hourly mean temperature forecast for the 24 hours after its
    last observed hour: recent level, linear trend and the sensor's daily cycle."""
    return forecast_report(_bronze(spark, root))


def anomaly_report(bronze: DataFrame, share: float = ANOMALY_SHARE, z: float = ANOMALY_Z) -> DataFrame:
    """Robust z-scores per reading: deviation from the sensor's median, scaled by
    its median absolute deviation (MAD), for each measure; the score is the larger
    of the two.  Readings above ``z`` within the top ``share`` of scores are flagged."""
    t, h = valid("temperature"), valid("humidity")
    acc = 1000
    medians = bronze.groupBy("sensor_id").agg(F.percentile_approx(t, 0.5, acc).alias("_mt"),
                                              F.percentile_approx(h, 0.5, acc).alias("_mh"))
    dev = bronze.join(medians, "sensor_id")
    mads = dev.groupBy("sensor_id").agg(
        F.percentile_approx(F.abs(t - F.col("_mt")), 0.5, acc).alias("_dt"),
        F.percentile_approx(F.abs(h - F.col("_mh")), 0.5, acc).alias("_dh"))
    model = medians.join(mads, "sensor_id")
    scored = bronze.join(model, "sensor_id").select(
        "sensor_id", "event_time", "ingest_time", "temperature", "humidity",
        (0.6745 * F.abs(t - F.col("_mt")) / F.greatest(F.col("_dt"), F.lit(RESOLUTION))).alias("_zt"),
        (0.6745 * F.abs(h - F.col("_mh")) / F.greatest(F.col("_dh"), F.lit(RESOLUTION))).alias("_zh"))
    score = F.greatest("_zt", "_zh")
    scored = scored.withColumn("score", score).drop("_zt", "_zh")
    cutoff = scored.select(F.percentile_approx("score", 1.0 - share, 10_000)).scalar()
    flagged = (F.col("score") > z) & (F.col("score") >= cutoff)
    return scored.withColumn("is_anomaly", F.coalesce(flagged, F.lit(False)))


def reading_anomaly_model(spark: SparkSession, root: str) -> DataFrame:
    """Every Bronze reading with its robust anomaly score and flag."""
    return anomaly_report(_bronze(spark, root))
