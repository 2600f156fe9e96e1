"""Topic reports against a record-at-a-time Python version of the same rules."""

import collections
import math

import pytest

from sensorlake.plans import measurements
from sensorlake.plans import topic_reports as T
from tests import brute
from tests.conftest import lake
from tests.spark_rows import as_tuples, key, same_multiset, table_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def topic(request):
    root = lake(request.param)
    rows = table_rows(root, "topic_messages")
    return root, rows, brute.topic_records(rows)


def test_topic_ingest_audit(spark, topic):
    root, rows, recs = topic
    counts = collections.Counter(r["outcome"] for r in recs)
    names = ["empty_value", "malformed", "missing_sensor_id", "bad_event_time", "accepted"]
    assert as_tuples(T.topic_ingest_audit(spark, root)) == sorted([(n, counts.get(n, 0)) for n in names], key=repr)
    assert sum(counts.values()) == len(rows)


def test_topic_decode(spark, topic):
    root, _, recs = topic
    expected = [(r["topic"], r["partition"], r["offset"], r["sensor_id"], r["temperature"], r["humidity"],
                 r["event_time"]) for r in recs]
    assert same_multiset(as_tuples(T.topic_decode(spark, root)), expected)


def test_producer_lag(spark, topic):
    root, _, recs = topic
    days = {}
    for r in recs:
        if r["outcome"] != "accepted":
            continue
        et = r["kept"][3]
        lag = math.floor((r["timestamp"] - et).total_seconds())
        d = days.setdefault(et.date(), [0, 0, None])
        d[0] += 1
        d[1] += lag > 600
        d[2] = lag if d[2] is None else max(d[2], lag)
    expected = [(day, n, late, worst) for day, (n, late, worst) in days.items()]
    assert same_multiset(as_tuples(T.producer_lag(spark, root)), expected)


def test_silver_dedup_keeps_first_received(spark, topic):
    root, _, recs = topic
    best = {}
    for r in recs:
        if r["outcome"] != "accepted":
            continue
        k = (r["kept"][0], r["kept"][3])
        order = (r["timestamp"], r["partition"], r["offset"])
        if k not in best or order < best[k][0]:
            best[k] = (order, r["kept"])
    expected = [(s, t, kept[1], kept[2], t.date()) for (s, t), (_, kept) in best.items()]
    result = T.silver_dedup(spark, root)
    assert same_multiset(as_tuples(result, ["sensor_id", "event_time", "temperature", "humidity", "day"]), expected)


def test_silver_upsert_rerun_adds_nothing(spark, workdir):
    root = lake("sf0.01")
    first = T.first_received(T._topic(spark, root))
    table = f"{workdir}/silver_dedup"
    n1 = T.upsert_first_seen(spark, first, table).count()
    n2 = T.upsert_first_seen(spark, first, table).count()
    assert n1 == n2 == first.count()


def test_curated_union_and_overlap(spark, topic):
    root, _, recs = topic
    landing = brute.landing_records(table_rows(root, "landing_lines"))
    files = [r["kept"] for r in landing if r["outcome"] == "accepted"]
    msgs = [r["kept"] for r in recs if r["outcome"] == "accepted"]
    expected = ([("files", *k, k[3].date()) for k in files] + [("topic", *k, k[3].date()) for k in msgs])
    assert same_multiset(as_tuples(T.curated_union(spark, root)), expected)
    f_pairs = {(k[0], k[3]) for k in files}
    t_pairs = {(k[0], k[3]) for k in msgs}
    days = collections.defaultdict(lambda: [0, 0, 0])
    for p in f_pairs | t_pairs:
        days[p[1].date()][0 if p not in t_pairs else (1 if p not in f_pairs else 2)] += 1
    assert same_multiset(as_tuples(T.source_overlap(spark, root)), [(d, *v) for d, v in days.items()])


def test_topic_inspect_batch_keeps_every_record(spark, topic):
    root, rows, _ = topic
    got = T.topic_inspect_batch(spark, root)
    assert got.count() == len(rows)
    empty = [r for r in got.collect() if r["value_str"] == ""]
    assert len(empty) == sum(1 for r in rows if r["value"] is not None and len(r["value"]) == 0)


def test_late_duplicates(spark, topic):
    root, _, recs = topic
    batches = table_rows(root, "silver_batches")
    delivered = [(r, b) for r in recs if r["outcome"] == "accepted" for b in batches
                 if (b["topic"], b["partition"]) == (r["topic"], r["partition"])
                 and b["from_offset"] <= r["offset"] < b["until_offset"]]
    first = {}
    for r, b in delivered:
        k = (r["kept"][0], r["kept"][3])
        first[k] = min(first.get(k, b["started"]), b["started"])
    expected = []
    for r, b in delivered:
        start = first[r["kept"][0], r["kept"][3]]
        if b["started"] > start:
            expected.append((r["topic"], r["partition"], r["offset"], b["batch_id"], r["kept"][0], r["kept"][3],
                             b["started"], start, math.floor((b["started"] - start).total_seconds())))
    assert same_multiset(as_tuples(T.silver_late_duplicates(spark, root)), expected)


def test_unified_measurements(spark, topic):
    root, _, recs = topic
    landing = brute.landing_records(table_rows(root, "landing_lines"))
    narrow = [r["kept"] for r in brute.narrow_records(table_rows(root, "narrow_lines")) if r["kept"] is not None]
    counts = collections.defaultdict(lambda: [0, 0, 0])
    for feed, found in enumerate([landing, recs]):
        for sensor, temperature, humidity, time in (r["kept"] for r in found if r["outcome"] == "accepted"):
            for name, unit, value in [("temperature", "°C", temperature), ("humidity", "%", humidity)]:
                if value is not None:
                    counts[sensor, name, unit, None, None, time, key(value), time.date()][feed] += 1
    for k in narrow:
        if k["value"] is not None:
            counts[k["device_id"], k["type"], k["unit"], k["building"], k["floor"], k["event_time"], key(k["value"]),
                   k["event_time"].date()][2] += 1
    assert same_multiset(as_tuples(measurements.unified_measurements(spark, root)), [(*k, *n) for k, n in counts.items()])


def test_unread_ranges(spark, topic):
    root, _, recs = topic
    ranges = collections.defaultdict(list)
    for b in table_rows(root, "silver_batches"):
        ranges[b["topic"], b["partition"]].append((b["from_offset"], b["until_offset"]))
    runs, before = [], None
    for r in sorted(recs, key=lambda r: (r["topic"], r["partition"], r["offset"])):
        place = (r["topic"], r["partition"])
        if any(a <= r["offset"] < b for a, b in ranges[place]):
            before = None
            continue
        if before != place:
            runs.append([*place, r["offset"], r["offset"], 0, 0])
        before = place
        runs[-1][3] = r["offset"]
        runs[-1][4] += 1
        runs[-1][5] += r["outcome"] == "accepted"
    expected = [(*run, all(b <= run[3] for _, b in ranges[run[0], run[1]])) for run in runs]
    assert same_multiset(as_tuples(T.unread_topic_ranges(spark, root)), expected)
