"""Landing reports against a record-at-a-time Python version of the same rules."""

import collections

import pytest

from sensorlake.plans import landing_reports as L
from tests import brute
from tests.conftest import lake
from tests.spark_rows import as_tuples, same_multiset, table_rows

LAKES = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=LAKES)
def landing(request):
    root = lake(request.param)
    rows = table_rows(root, "landing_lines")
    return root, rows, brute.landing_records(rows)


def test_ingest_audit(spark, landing):
    root, _, recs = landing
    counts = collections.Counter(r["outcome"] for r in recs)
    expected = [(o, counts.get(o, 0)) for o in ["malformed", "missing_sensor_id", "bad_event_time", "accepted"]]
    assert as_tuples(L.ingest_audit(spark, root)) == sorted(expected, key=repr)


def test_landing_parse(spark, landing):
    root, _, recs = landing
    expected = [(r["path"], r["line_no"], r["element"], r["sensor_id"], r["temperature"], r["humidity"],
                 r["event_time"] if isinstance(r["record"], dict) else None) for r in recs]
    assert same_multiset(as_tuples(L.landing_parse(spark, root)), expected)


def test_reject_quarantine(spark, landing):
    root, _, recs = landing
    expected = [(r["path"], r["line_no"], r["element"], r["line"], r["outcome"]) for r in recs
                if r["outcome"] != "accepted"]
    assert same_multiset(as_tuples(L.reject_quarantine(spark, root)), expected)


def test_bad_time_formats(spark, landing):
    root, _, recs = landing
    counts = collections.Counter(r["event_time"] for r in recs if r["outcome"] == "bad_event_time")
    assert same_multiset(as_tuples(L.bad_time_formats(spark, root)), list(counts.items()))


def test_unknown_fields(spark, landing):
    root, _, recs = landing
    counts = collections.Counter()
    for r in recs:
        if isinstance(r["record"], dict):
            for k in r["record"]:
                if k not in ("sensor_id", "temperature", "humidity", "event_time"):
                    counts[k] += 1
    assert same_multiset(as_tuples(L.unknown_fields(spark, root)), list(counts.items()))


def test_file_ingest_stats(spark, landing):
    root, rows, recs = landing
    consumed = brute.consumed_lines(rows)
    stats = {}
    for r in consumed:
        s = stats.setdefault(r["path"], {"modified": r["modified"], "lines": 0, "records": 0, "accepted": 0,
                                         "times": []})
        s["lines"] += 1
    for r in recs:
        s = stats[r["path"]]
        s["records"] += 1
        if r["outcome"] == "accepted":
            s["accepted"] += 1
            s["times"].append(r["kept"][3])
    expected = [(p, s["modified"], s["lines"], s["records"], s["accepted"], s["records"] - s["accepted"],
                 min(s["times"]) if s["times"] else None, max(s["times"]) if s["times"] else None)
                for p, s in stats.items()]
    assert same_multiset(as_tuples(L.file_ingest_stats(spark, root)), expected)


def test_redelivered_files(spark, landing):
    root, rows, recs = landing
    files = collections.defaultdict(list)
    modified = {}
    for r in brute.consumed_lines(rows):
        files[r["path"]].append((r["line_no"], r["line"]))
        modified[r["path"]] = r["modified"]
    content = {p: tuple(t for _, t in sorted(v)) for p, v in files.items()}
    by_content = collections.defaultdict(list)
    for p, c in content.items():
        by_content[c].append(p)
    accepted = collections.Counter(r["path"] for r in recs if r["outcome"] == "accepted")
    expected = []
    for c, paths in by_content.items():
        if len(paths) < 2:
            continue
        original = min(paths, key=lambda p: (modified[p], p))
        expected += [(p, original, len(c), accepted.get(p, 0)) for p in paths if modified[p] > modified[original]]
    assert same_multiset(as_tuples(L.redelivered_files(spark, root)), expected)


def test_edited_files(spark, landing):
    root, rows, _ = landing
    versions = collections.defaultdict(lambda: collections.defaultdict(dict))
    for r in rows:
        name = r["path"].rsplit("/", 1)[-1]
        if name.startswith((".", "_")):
            continue
        versions[r["path"]][r["modified"]][r["line_no"]] = r["line"]
    expected = []
    for path, vs in versions.items():
        if len(vs) < 2:
            continue
        first = min(vs)
        ignored = sum(1 for m, lines in vs.items() if m != first
                      for n, text in lines.items() if vs[first].get(n) != text)
        expected.append((path, len(vs), first, max(vs), ignored))
    assert same_multiset(as_tuples(L.edited_files(spark, root)), expected)


def test_landing_file_latency(spark, landing):
    root, _, recs = landing
    last = {}
    modified = {}
    for r in recs:
        modified[r["path"]] = r["modified"]
        if r["outcome"] == "accepted":
            t = r["kept"][3]
            last[r["path"]] = max(last.get(r["path"], t), t)
    got = {r["path"]: r["latency_seconds"] for r in L.landing_file_latency(spark, root).collect()}
    for path, t in last.items():
        assert got[path] == int((modified[path] - t).total_seconds() // 1)
