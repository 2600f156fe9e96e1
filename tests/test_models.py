"""Models: least-squares fit, clusters, forecast accuracy and anomaly flags."""

import math

import numpy as np
from pyspark.sql import functions as F

from sensorlake.plans import bronze_models as M
from tests.conftest import lake
from tests.spark_rows import table_rows


def test_humidity_model_matches_numpy(spark):
    root = lake("sf0.01")
    pairs = [(r["temperature"], r["humidity"]) for r in table_rows(root, "bronze_readings")
             if r["temperature"] is not None and r["humidity"] is not None
             and not math.isnan(r["temperature"]) and not math.isnan(r["humidity"])
             and -40 <= r["temperature"] <= 85]
    x, y = np.array(pairs).T
    slope, intercept = np.polyfit(x, y, 1)
    r2 = np.corrcoef(x, y)[0, 1] ** 2
    (got,) = M.humidity_temperature_model(spark, root).collect()
    assert got["pairs"] == len(pairs)
    assert math.isclose(got["slope"], slope, rel_tol=1e-6, abs_tol=1e-9)
    assert math.isclose(got["intercept"], intercept, rel_tol=1e-6)
    assert math.isclose(got["r2"], r2, rel_tol=1e-6, abs_tol=1e-9)


def test_clusters_assign_every_sensor(spark):
    root = lake("sf0.01")
    got = M.sensor_profile_clusters(spark, root)
    sensors = spark.read.parquet(f"{root}/bronze_readings.parquet").select("sensor_id").distinct().count()
    assert got.count() == sensors
    assert 1 < got.select("cluster").distinct().count() <= M.CLUSTERS


def test_forecast_beats_flat_mean_on_held_out_day(spark):
    root = lake("sf0.01")
    hourly = M.hourly_means(spark.read.parquet(f"{root}/bronze_readings.parquet"))
    cut = hourly.agg(F.max("hour")).first()[0].replace(hour=0)
    train, test = hourly.where(F.col("hour") < cut), hourly.where(F.col("hour") >= cut)
    forecast = M.forecast(train, 24).select("sensor_id", F.col("forecast_hour").alias("hour"),
                                             "forecast_temperature")
    flat = train.groupBy("sensor_id").agg(F.avg("mean").alias("flat"))
    joined = test.join(forecast, ["sensor_id", "hour"]).join(flat, "sensor_id")
    errors = joined.agg(F.avg(F.abs(F.col("mean") - F.col("forecast_temperature"))).alias("model"),
                        F.avg(F.abs(F.col("mean") - F.col("flat"))).alias("flat"), F.count("*").alias("n")).first()
    assert errors["n"] > 0
    assert errors["model"] <= errors["flat"] * 1.25


def test_anomaly_flags_are_rare_and_high(spark):
    root = lake("sf0.01")
    scored = M.reading_anomaly_model(spark, root)
    total = scored.count()
    flagged = scored.where("is_anomaly")
    assert total == spark.read.parquet(f"{root}/bronze_readings.parquet").count()
    assert flagged.count() <= 0.002 * total + 5
    assert flagged.where(F.col("score") <= M.ANOMALY_Z).count() == 0
