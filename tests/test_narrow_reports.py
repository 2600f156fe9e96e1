"""Narrow reports against a record-at-a-time Python version of the same rules."""

import bisect
import collections
import datetime as dt

import pytest

from sensorlake.plans import narrow_reports as N
from tests import brute
from tests.conftest import lake
from tests.spark_rows import as_tuples, same_multiset, table_rows

UNITS = {"temperature": "°C", "humidity": "%", "co2": "ppm", "energy_consumption": "kWh"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def narrow(request):
    root = lake(request.param)
    recs = brute.narrow_records(table_rows(root, "narrow_lines"))
    return root, recs, [r["kept"] for r in recs if r["kept"] is not None]


def _avg(values):
    return sum(values) / len(values) if values else None


def test_narrow_audit(spark, narrow):
    root, recs, _ = narrow
    counts = collections.Counter(r["outcome"] for r in recs)
    names = ["malformed", "missing_device_id", "bad_timestamp", "accepted"]
    assert as_tuples(N.narrow_audit(spark, root)) == sorted([(n, counts.get(n, 0)) for n in names], key=repr)


def test_type_summary(spark, narrow):
    root, _, kept = narrow
    groups = collections.defaultdict(list)
    for k in kept:
        groups[(k["type"], k["unit"])].append(k)
    expected = []
    for (t, u), ks in groups.items():
        vals = [k["value"] for k in ks if k["value"] is not None]
        expected.append((t, u, len(ks), len({k["device_id"] for k in ks}), min(vals) if vals else None,
                         max(vals) if vals else None, _avg(vals)))
    assert same_multiset(as_tuples(N.narrow_type_summary(spark, root)), expected)


def test_unit_mismatch(spark, narrow):
    root, _, kept = narrow
    expected = []
    for k in kept:
        exp = UNITS.get(k["type"])
        if exp is None:
            expected.append((k["device_id"], k["event_time"], k["type"], k["unit"], k["value"], None, "type"))
        elif k["unit"] != exp:
            expected.append((k["device_id"], k["event_time"], k["type"], k["unit"], k["value"], exp, "unit"))
    assert same_multiset(as_tuples(N.narrow_unit_mismatch(spark, root)), expected)


def test_hourly_pivot(spark, narrow):
    root, _, kept = narrow
    groups = collections.defaultdict(list)
    for k in kept:
        groups[(k["building"], k["floor"], k["event_time"].replace(minute=0, second=0, microsecond=0))].append(k)
    expected = []
    for (b, f, h), ks in groups.items():
        means = [_avg([k["value"] for k in ks if k["type"] == t and k["value"] is not None]) for t in UNITS]
        expected.append((b, f, h, *means, len(ks)))
    assert same_multiset(as_tuples(N.building_floor_hourly_pivot(spark, root)), expected)


def test_cube(spark, narrow):
    root, _, kept = narrow
    expected = []
    for mask in range(8):
        groups = collections.defaultdict(list)
        for k in kept:
            key = (None if mask & 4 else k["building"], None if mask & 2 else k["floor"],
                   None if mask & 1 else k["type"])
            groups[key].append(k["value"])
        for key, vals in groups.items():
            expected.append((mask, *key, len(vals), _avg([v for v in vals if v is not None])))
    assert same_multiset(as_tuples(N.narrow_cube(spark, root)), expected)


def test_energy_totals(spark, narrow):
    root, _, kept = narrow
    groups = collections.defaultdict(lambda: [0.0, 0, 0])
    for k in kept:
        if k["type"] != "energy_consumption":
            continue
        g = groups[(k["building"], k["event_time"].date())]
        if k["unit"] == "kWh" and k["value"] is not None:
            g[0] += k["value"]
            g[1] += 1
        if k["unit"] != "kWh":
            g[2] += 1
    assert same_multiset(as_tuples(N.energy_daily_totals(spark, root)), [(*key, *v) for key, v in groups.items()])


def test_co2_episodes(spark, narrow):
    root, _, kept = narrow
    levels = collections.defaultdict(dict)
    for k in kept:
        if k["type"] == "co2" and k["unit"] == "ppm" and k["value"] is not None:
            d = levels[(k["building"], k["floor"])]
            d[k["event_time"]] = max(d.get(k["event_time"], k["value"]), k["value"])
    expected = []
    for (b, f), d in levels.items():
        run = []
        for t in sorted(d) + [None]:
            if t is not None and d[t] > 1000:
                run.append(t)
                continue
            if run:
                expected.append((b, f, run[0], run[-1], len(run), max(d[x] for x in run)))
            run = []
    assert same_multiset(as_tuples(N.co2_alert_episodes(spark, root)), expected)


def test_device_spread(spark, narrow):
    root, _, kept = narrow
    groups = collections.defaultdict(list)
    for k in kept:
        groups[k["device_id"]].append(k)
    expected = [(d, len(ks), len({(k["building"], k["floor"]) for k in ks}),
                 len({k["type"] for k in ks if k["type"] is not None}),
                 min(k["event_time"] for k in ks), max(k["event_time"] for k in ks)) for d, ks in groups.items()]
    assert same_multiset(as_tuples(N.device_location_spread(spark, root)), expected)


def test_device_day_coverage(spark, narrow):
    root, _, kept = narrow
    slots = collections.defaultdict(set)
    for k in kept:
        t = k["event_time"]
        stamp = int((t - dt.datetime(1970, 1, 1)).total_seconds()) // 300
        slots[(k["device_id"], k["type"], t.date())].add(stamp)
    expected = [(*key, len(v), len(v) / 288) for key, v in slots.items()]
    assert same_multiset(as_tuples(N.device_day_coverage(spark, root)), expected)


def test_zoned_time_rule():
    assert brute.parse_zoned_time("2025-03-01T10:00:00+01:00") == dt.datetime(2025, 3, 1, 9, 0)


def test_co2_floor_climate(spark, narrow):
    root, _, kept = narrow
    known = collections.defaultdict(lambda: collections.defaultdict(list))
    for k in kept:
        if k["value"] is not None and k["building"] is not None and k["floor"] is not None:
            known[k["type"], k["building"], k["floor"]][k["event_time"]].append(k["value"])
    times = {place: sorted(values) for place, values in known.items()}
    expected = []
    for k in kept:
        if k["type"] != "co2":
            continue
        row = [k["device_id"], k["building"], k["floor"], k["event_time"], k["value"]]
        for measure in ("temperature", "humidity"):
            place = (measure, k["building"], k["floor"])
            n = bisect.bisect_right(times.get(place, []), k["event_time"])
            at = times[place][n - 1] if n else None
            row += [_avg(known[place][at]), (k["event_time"] - at) // dt.timedelta(seconds=1)] if n else [None, None]
        expected.append(tuple(row))
    assert same_multiset(as_tuples(N.co2_floor_climate(spark, root)), expected)
