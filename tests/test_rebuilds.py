"""Rebuilt tables against a record-at-a-time Python version, and their reruns."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.sequence import with_running_max
from sensorlake.plans import rebuilds, topic_reports
from tests import brute
from tests.conftest import lake
from tests.spark_rows import as_tuples, key, same_multiset, table_rows

READING = ["sensor_id", "temperature", "humidity", "event_time"]


def current_lines(rows):
    """Lines of the latest versions of visible paths, each content once."""
    last, files = {}, collections.defaultdict(list)
    for r in rows:
        if not r["path"].rsplit("/", 1)[-1].startswith((".", "_")):
            last[r["path"]] = max(last.get(r["path"], r["modified"]), r["modified"])
    for r in sorted(rows, key=lambda r: r["line_no"]):
        if last.get(r["path"]) == r["modified"]:
            files[r["path"]].append(r)
    by_content = collections.defaultdict(list)
    for path, lines in files.items():
        by_content[tuple(r["line"] for r in lines)].append((last[path], path))
    return [r for same in by_content.values() for r in files[min(same)[1]]]


def kept(rows):
    return [(r["path"], *r["kept"]) for r in brute.landing_records(rows) if r["outcome"] == "accepted"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feeds(request):
    root = lake(request.param)
    lines = table_rows(root, "landing_lines")
    return root, lines, kept(current_lines(lines)), brute.topic_records(table_rows(root, "topic_messages"))


def test_bronze_rebuild(spark, feeds):
    root, _, rebuilt, _ = feeds
    got = rebuilds.bronze_rebuild(spark, root)
    assert got.columns == schemas.REBUILT.fieldNames()
    assert same_multiset(as_tuples(got, ["path", *READING]), rebuilt)
    assert got.where("day != to_date(event_time) OR ingest_time IS NULL").count() == 0


def test_rebuild_of_edited_and_redelivered_files(spark, workdir):
    """Made-up files: one edited, one delivered again, one with the same lines in another order."""
    event = '{{"sensor_id": "{}", "temperature": 1, "event_time": "2025-03-01 00:00:00"}}'.format
    time = lambda day: dt.datetime(2025, 3, day)
    files = [("in/a", 1, ["old"]), ("in/a", 3, ["new", "b"]), ("in/b", 2, ["x", "y"]), ("in/c", 4, ["x", "y"]),
             ("in/d", 4, ["y", "x"]), ("in/.e", 1, ["hidden"])]
    rows = [(path, time(day), n + 1, event(name)) for path, day, names in files for n, name in enumerate(names)]
    lines = spark.createDataFrame(rows, schemas.LANDING_LINES)
    for _ in range(2):
        rebuilt = rebuilds.rebuild_bronze(spark, lines, f"{workdir}/bronze")
        assert as_tuples(rebuilt, ["path", "sensor_id"]) == [
            ("in/a", "b"), ("in/a", "new"), ("in/b", "x"), ("in/b", "y"), ("in/d", "x"), ("in/d", "y")]
    changes = {(r.sensor_id, r.live_rows, r.rebuilt_rows) for r in rebuilds.rebuild_changes(lines).collect()}
    assert changes == {("old", 1, 0), ("new", 0, 1), ("b", 0, 1), ("x", 3, 2), ("y", 3, 2)}


def test_bronze_rebuild_changes(spark, feeds):
    root, lines, rebuilt, _ = feeds
    count = lambda rows: collections.Counter(tuple(map(key, row[1:])) for row in rows)
    live, new = count(kept(lines)), count(rebuilt)
    expected = [(*r, r[3].date(), live[r], new[r]) for r in live | new if live[r] != new[r]]
    got = rebuilds.bronze_rebuild_changes(spark, root)
    assert expected and same_multiset(as_tuples(got, [*READING, "day", "live_rows", "rebuilt_rows"]), expected)


def reprocessed(recs, starts):
    start = {(s["topic"], s["partition"]): s["start_offset"] for s in starts}
    return [(r["topic"], r["partition"], r["offset"], *r["kept"]) for r in recs if r["outcome"] == "accepted"
            and r["offset"] >= start.get((r["topic"], r["partition"]), float("inf"))]


def test_silver_reprocess(spark, feeds):
    root, _, _, recs = feeds
    got = rebuilds.silver_reprocess(spark, root)
    assert got.columns == schemas.REPROCESSED.fieldNames()
    assert same_multiset(as_tuples(got, ["topic", "partition", "offset", *READING]),
                         reprocessed(recs, table_rows(root, "replay_starts")))


def test_reprocessing_again_replaces_later_offsets_only(spark, feeds, workdir):
    root, _, _, recs = feeds
    columns = ["topic", "partition", "offset", *READING]
    offsets = sorted(r["offset"] for r in recs if r["partition"] == 1)
    run = lambda source, *starts: rebuilds.reprocess_silver(spark, source, spark.createDataFrame(
        [("sensor_feed", p, o) for p, o in starts], "topic string, partition int, start_offset long"), f"{workdir}/silver", "parquet")
    first = [(0, -2), (1, offsets[10]), (2, -2)]
    expected = reprocessed(recs, [{"topic": "sensor_feed", "partition": p, "start_offset": o} for p, o in first])
    for _ in range(2):
        assert same_multiset(as_tuples(run(f"{root}/topic_messages.parquet", *first), columns), expected)
    # The topic has since lost everything from the middle of partition 1 on.
    middle = offsets[len(offsets) // 2]
    spark.read.parquet(f"{root}/topic_messages.parquet").where(F.col("offset") < middle).write.parquet(f"{workdir}/topic")
    left = [r for r in expected if r[1] != 1 or r[2] < middle]
    assert same_multiset(as_tuples(run(f"{workdir}/topic", (1, middle)), columns), left)


def test_gold_sensor_days(spark, feeds):
    root, _, rebuilt, recs = feeds
    readings = collections.defaultdict(lambda: ([], [], set()))
    for feed, rows in (("files", [r[1:] for r in rebuilt]), ("topic", [r["kept"] for r in recs if r["outcome"] == "accepted"])):
        for sensor, temperature, humidity, time in rows:
            temperatures, humidities, feeds_ = readings[sensor.strip().upper(), time]
            temperatures += [temperature] if temperature is not None and -40 <= temperature <= 85 else []
            humidities += [humidity] if humidity is not None and 0 <= humidity <= 100 else []
            feeds_.add(feed)
    days = collections.defaultdict(list)
    for (sensor, time), found in readings.items():
        days[sensor, time.date()].append(found)
    mean = lambda values: sum(values) / len(values) if values else None
    expected = []
    for place, found in days.items():
        t, h = [max(f[0]) for f in found if f[0]], [max(f[1]) for f in found if f[1]]
        expected.append((*place, len(found), sum("files" in f[2] for f in found), sum("topic" in f[2] for f in found),
                         min(t, default=None), max(t, default=None), mean(t), mean(h)))
    got = rebuilds.gold_sensor_days(spark, root)
    same_case = got.withColumn("sensor_id", F.upper("sensor_id"))
    assert same_multiset(as_tuples(same_case), expected)


def test_silver_backlog(spark, feeds):
    root, _, _, recs = feeds
    expected = []
    for b in table_rows(root, "silver_batches"):
        newest = max((r["offset"] for r in recs if (r["topic"], r["partition"]) == (b["topic"], b["partition"])
                      and r["timestamp"] <= b["started"]), default=None)
        behind = 0 if newest is None else max(0, newest + 1 - b["until_offset"])
        expected.append((b["batch_id"], b["topic"], b["partition"], b["started"], b["until_offset"] - b["from_offset"],
                         newest, behind))
    assert same_multiset(as_tuples(topic_reports.silver_backlog(spark, root)), expected)


def test_running_maximum_of_a_split_key(spark):
    rows = [(n * 37 % 1000, n % 7 or None, n) for n in range(1000)]
    df = spark.createDataFrame([("k", at, value) for at, value, _ in rows], "k string, at long, v int")
    expected, highest = {}, None
    for at, value, _ in sorted(rows):
        highest = value if highest is None else max(highest, value or 0)
        expected[at] = highest
    for chunk_rows in (50, 10_000):
        found = with_running_max(df, ["k"], "at", None, "v", "highest", chunk_rows)
        assert {r["at"]: r["highest"] for r in found.collect()} == expected
