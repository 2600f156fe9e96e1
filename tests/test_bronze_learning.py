"""Shift points, forecast features, the quantile store and similar sensors against plain Python."""

import collections
import datetime as dt
import math

import numpy as np
import pytest

from sensorlake import schemas
from sensorlake.plans import quantile_store, shift_points, training_sets
from tests.conftest import lake
from tests.spark_rows import as_tuples, same_multiset, table_rows

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bronze(request):
    root = lake(request.param)
    return root, table_rows(root, "bronze_readings")


def plausible(rows):
    return [r for r in rows if r["temperature"] is not None and -40 <= r["temperature"] <= 85]


def shifts(rows):
    sensors = collections.defaultdict(dict)
    for r in plausible(rows):
        x = round(r["temperature"] * 100)
        sensors[r["sensor_id"]][r["event_time"]] = max(x, sensors[r["sensor_id"]].get(r["event_time"], x))
    for sensor, readings in sensors.items():
        hours = collections.defaultdict(list)
        for time, x in readings.items():
            hours[time.hour].append(x)
        usual = {hour: sorted(found)[(len(found) - 1) // 2] for hour, found in hours.items()}
        for direction, sign in (("up", 1), ("down", -1)):
            total, since = 0, None
            for time in sorted(readings):
                before, total = total, max(0, total + sign * (readings[time] - usual[time.hour]) - 50)
                since = time if not before else since
                if before <= 500 < total:
                    yield sensor, direction, since, time


def test_shift_points(spark, bronze):
    root, rows = bronze
    expected = list(shifts(rows))
    assert expected and same_multiset(as_tuples(shift_points.temperature_shift_points(spark, root)), expected)


def test_shift_points_of_split_sensors(spark):
    root = lake("sf0.001")
    expected, readings = list(shifts(table_rows(root, "bronze_readings"))), spark.read.parquet(f"{root}/bronze_readings.parquet")
    for chunk_rows in (40, 300):
        assert same_multiset(as_tuples(shift_points.shift_points_report(readings, chunk_rows=chunk_rows)), expected)


def test_forecast_training_set(spark, bronze):
    root, rows = bronze
    sensors = collections.defaultdict(list)
    for r in plausible(rows):
        sensors[r["sensor_id"]].append((r["event_time"], r["temperature"], r["ingest_time"]))
    mean = lambda found: sum(f[1] for f in found) / len(found) if found else None
    expected = []
    for sensor, readings in sensors.items():
        for cutoff in {time.replace(minute=0, second=0, microsecond=0) for time, _, _ in readings}:
            known = [r for r in readings if r[0] < cutoff and r[2] < cutoff]
            last, recent = max(known, default=None), [r for r in known if r[0] >= cutoff - 24 * HOUR]
            expected.append((
                sensor, cutoff, mean([r for r in readings if cutoff <= r[0] < cutoff + HOUR]), last and last[1],
                last and math.floor((cutoff - last[0]).total_seconds()), len(recent), mean(recent),
                mean([r for r in recent if r[0] < cutoff - 23 * HOUR])))
    assert same_multiset(as_tuples(training_sets.forecast_training_set(spark, root)), expected)


def test_forecast_rows_are_spread_after_the_last_shuffle(spark):
    """Readings are moved twice: to be added up by hour, and to their sensor."""
    readings = spark.createDataFrame([], schemas.CURATED)
    plan = training_sets.forecast_rows(readings)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 2, plan


def assert_quantiles(found, groups):
    assert {(r["day"], r["sensor_id"]) for r in found} == set(groups)
    for r in found:
        values = sorted(groups[r["day"], r["sensor_id"]])
        assert r["values"] == len(values)
        for name, q in quantile_store.QUANTILES.items():
            first, last = np.searchsorted(values, r[name]) + 1, np.searchsorted(values, r[name], "right")
            wanted, slack = math.ceil(q * len(values)), 0.01 * len(values)
            assert r[name] in values and first - slack <= wanted <= last + slack


def test_quantile_store(spark, bronze):
    root, rows = bronze
    groups = collections.defaultdict(list)
    for r in rows:
        if r["temperature"] is not None and not math.isnan(r["temperature"]):
            for sensor in (r["sensor_id"], None):
                groups[r["event_time"].date(), sensor].append(r["temperature"])
    assert_quantiles(quantile_store.quantile_store(spark, root).collect(), groups)


def test_new_readings_are_merged_into_the_store(spark, workdir):
    readings = spark.read.parquet(f"{lake('sf0.001')}/bronze_readings.parquet")
    parts = readings.where("day < '2025-03-20'"), readings.where("day >= '2025-03-20'")
    early, late = parts[0].where("hash(event_time) % 2 = 0"), parts[0].where("hash(event_time) % 2 != 0")
    for part in (early, parts[1], late):
        store = quantile_store.add_readings(spark, part, f"{workdir}/store")
    whole = quantile_store.summaries(readings)
    columns = ["sensor_id", "hour", "values", "day"]
    assert store.count() == store.select("sensor_id", "hour").distinct().count()
    assert same_multiset(as_tuples(store, columns), as_tuples(whole, columns))


def hits(found, curves):
    """The share of rows among the five nearest of all others."""
    names = list(curves)
    place, matrix = {name: i for i, name in enumerate(names)}, np.array([curves[name] for name in names])
    limits, good = {}, 0
    for r in found:
        distances = np.sqrt(np.square(matrix - matrix[place[r["sensor_id"]]]).sum(axis=1))
        assert r["sensor_id"] != r["similar_id"] and math.isclose(r["distance"], distances[place[r["similar_id"]]], abs_tol=1e-6)
        if r["sensor_id"] not in limits:
            limits[r["sensor_id"]] = np.partition(np.delete(distances, place[r["sensor_id"]]), 4)[4]
        good += r["distance"] <= limits[r["sensor_id"]] + 1e-9
    assert len({(r["sensor_id"], r["similar_id"]) for r in found}) == len(found) == 5 * len(names)
    return good / len(found)
