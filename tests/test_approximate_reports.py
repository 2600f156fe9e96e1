"""Approximate reports must stay within their stated error bounds."""

import collections
import math

import pytest

from sensorlake.plans import bronze_reports as B
from tests.conftest import lake
from tests.spark_rows import table_rows


def _valid(x):
    return x is not None and not math.isnan(x)


def _rank_ok(values, q, got):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    lo = values.index(got) + 1
    hi = n - values[::-1].index(got)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def bronze(request):
    root = lake(request.param)
    return root, table_rows(root, "bronze_readings")


def test_temperature_quantiles(spark, bronze):
    root, rows = bronze
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["sensor_id"]].append(r["temperature"])
    for r in B.temperature_quantiles_per_sensor(spark, root).collect():
        vals = [v for v in groups[r["sensor_id"]] if _valid(v)]
        assert r["values"] == len(vals)
        if not vals:
            assert r["p05"] is None and r["p95"] is None
            continue
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            assert _rank_ok(vals, q, r[col]), (r["sensor_id"], q)


def test_latency_quantiles(spark, bronze):
    root, rows = bronze
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r["day"]].append((r["ingest_time"] - r["event_time"]).total_seconds())
    for r in B.ingest_latency_quantiles(spark, root).collect():
        vals = groups[r["day"]]
        assert r["rows"] == len(vals)
        for q, col in [(0.5, "p50_seconds"), (0.95, "p95_seconds"), (0.99, "p99_seconds")]:
            assert any(math.isclose(r[col], v, abs_tol=1e-6) for v in vals)
            got = min(vals, key=lambda v: abs(v - r[col]))
            assert _rank_ok(vals, q, got), (r["day"], q)


def test_approx_distinct(spark, bronze):
    root, rows = bronze
    exact = collections.defaultdict(set)
    for r in rows:
        exact[r["day"]].add(r["sensor_id"])
    got = B.approx_daily_active_sensors(spark, root).collect()
    assert len(got) == len(exact)
    for r in got:
        n = len(exact[r["day"]])
        if n < 100:
            assert r["sensors_approx"] == n
        else:
            assert abs(r["sensors_approx"] - n) <= 0.05 * n


def test_heavy_hitters(spark, bronze):
    root, rows = bronze
    counts = collections.Counter(r["sensor_id"] for r in rows)
    n = len(rows)
    got = {r["sensor_id"]: r["rows_estimate"] for r in B.heavy_hitter_sensors(spark, root).collect()}
    for s, c in counts.items():
        if c >= 0.01 * n:
            assert s in got
        if c < 0.009 * n:
            assert s not in got
    for s, est in got.items():
        assert abs(est - counts[s]) <= 0.001 * n


def test_sample_is_seeded_and_within_bounds(spark, bronze):
    root, rows = bronze
    first = B.sample_readings_per_day(spark, root).collect()
    second = B.sample_readings_per_day(spark, root).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, second))
    per_day = collections.Counter(r["day"] for r in rows)
    got = collections.Counter(r["day"] for r in first)
    for day, n in per_day.items():
        assert abs(got.get(day, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2
    source = collections.Counter(repr(tuple(r)) for r in B._bronze(spark, root).collect())
    for key, c in collections.Counter(repr(tuple(r)) for r in first).items():
        assert source[key] >= c


def test_sample_does_not_depend_on_file_splits(spark, workdir):
    spark.read.parquet(f"{lake('sf0.01')}/bronze_readings.parquet").coalesce(1).write.option(
        "parquet.block.size", 65536).parquet(f"{workdir}/bronze_readings.parquet")
    samples = []
    for size in ("100k", "128m"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(repr, B.sample_readings_per_day(spark, workdir).collect())))
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert samples[0] == samples[1] and 200 < len(samples[0]) < 380
