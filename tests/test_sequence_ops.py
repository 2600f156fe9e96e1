"""Chunked sequence scans must equal a plain per-key scan, whatever the chunking."""

import random

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators.ranking import exact_median, top_k
from sensorlake.operators.sequence import islands, with_last_known, with_previous, with_running_total, with_runs
from sensorlake.plans import bronze_reports


def _rows(seed, n=400):
    rnd = random.Random(seed)
    keys = ["hot"] * (n // 3) + [rnd.choice(["a", "b", None]) for _ in range(n - n // 3)]
    rows, used = [], set()
    for k in keys:
        while True:
            o = rnd.randint(0, 5000)
            if (k, o) not in used:
                used.add((k, o))
                break
        v = rnd.choice([None, rnd.randint(0, 3)])
        rows.append((k, o, v))
    return rows


@pytest.mark.parametrize("chunk_width", [1, 7, 100, 100000])
def test_previous_and_totals(spark, chunk_width):
    rows = _rows(chunk_width)
    df = spark.createDataFrame(rows, "k string, o int, v int")
    chunk = F.floor(F.col("o") / chunk_width)
    prev = {(r["k"], r["o"]): (r["prev_o"], r["prev_v"], r["prev_known_v"]) for r in
            with_previous(df, ["k"], "o", chunk, carry=["v"], last_known=["v"]).collect()}
    totals = {(r["k"], r["o"]): r["cum"] for r in
              with_running_total(df.fillna(0, ["v"]), ["k"], "o", chunk, "v", "cum").collect()}
    filled = {(r["k"], r["o"]): r["f"] for r in with_last_known(df, ["k"], "o", chunk, "v", "f").collect()}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, seq in by_key.items():
        seq.sort()
        running, last = 0, None
        for i, (o, v) in enumerate(seq):
            expected_prev = (seq[i - 1][0], seq[i - 1][1], last) if i else (None, None, None)
            assert prev[(k, o)] == expected_prev
            running += v or 0
            assert totals[(k, o)] == running
            last = v if v is not None else last
            assert filled[(k, o)] == last


def test_islands_number_runs(spark):
    rows = [("x", i, i % 5 == 0) for i in range(50)]
    df = spark.createDataFrame(rows, "k string, o int, s boolean")
    got = {r["o"]: r["n"] for r in islands(df, ["k"], "o", F.floor(F.col("o") / 3), "s", "n").collect()}
    assert got == {i: i // 5 + 1 for i in range(50)}


def test_top_k_matches_full_ranking(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["d1", "d2"]), rnd.randint(0, 30), f"s{rnd.randint(0, 40)}") for _ in range(600)]
    df = spark.createDataFrame(rows, "g string, v int, s string")
    got = top_k(df, ["g"], [F.col("v").desc(), F.col("s").asc()], 4, salt_buckets=8)
    for g in ["d1", "d2"]:
        expected = sorted([r for r in rows if r[0] == g], key=lambda r: (-r[1], r[2]))[:4]
        mine = sorted([r for r in got.collect() if r["g"] == g], key=lambda r: r["rank"])
        assert [(r["g"], r["v"], r["s"]) for r in mine] == expected


@pytest.mark.parametrize("chunk_rows", [3, 1000])
def test_exact_median(spark, chunk_rows):
    rnd = random.Random(5)
    rows = [(rnd.choice(["a", "b", "c"]), rnd.choice([None, round(rnd.uniform(-5, 5), 1)])) for _ in range(501)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: (r["values"], r["median"]) for r in exact_median(df, ["g"], "v", chunk_rows).collect()}
    for g in "abc":
        vals = sorted(v for k, v in rows if k == g and v is not None)
        n = len(vals)
        med = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[g][0] == n and got[g][1] == pytest.approx(med)


@pytest.mark.parametrize("chunk_width", [1, 13, 100000])
def test_single_pass_runs_match_plain_scan(spark, chunk_width):
    rows = _rows(chunk_width + 11)
    df = spark.createDataFrame(rows, "k string, o int, v int")

    def starts(cur, prev):
        return prev["o"].isNull() | (cur["o"] - prev["o"] > 40) | ~cur["v"].eqNullSafe(prev["v"])

    got = {(r["k"], r["o"]): (r["run"], r["prev_o"], r["prev_v"]) for r in
           with_runs(df, ["k"], "o", F.floor(F.col("o") / chunk_width), ["v"], starts, "run").collect()}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v))
    for k, seq in by_key.items():
        seq.sort()
        run = 0
        for i, (o, v) in enumerate(seq):
            p_o, p_v = seq[i - 1] if i else (None, None)
            if p_o is None or o - p_o > 40 or v != p_v:
                run += 1
            assert got[(k, o)] == (run, p_o, p_v), (k, o)


@pytest.mark.parametrize("chunk_rows", [5, 50, 10_000])
def test_adaptive_chunks_slice_only_heavy_keys(spark, chunk_rows):
    rows = _rows(chunk_rows)
    df = spark.createDataFrame(rows, "k string, o int, v int")
    got = {(r["k"], r["o"]): (r["prev_o"], r["cum"]) for r in with_running_total(
        with_previous(df, ["k"], "o", None, chunk_rows=chunk_rows).fillna(0, ["v"]), ["k"], "o", None, "v", "cum",
        chunk_rows).collect()}
    by_key = {}
    for k, o, v in rows:
        by_key.setdefault(k, []).append((o, v or 0))
    for k, seq in by_key.items():
        seq.sort()
        running = 0
        for i, (o, v) in enumerate(seq):
            running += v
            assert got[(k, o)] == (seq[i - 1][0] if i else None, running)


def test_slices_hold_few_rows_wherever_the_values_lie(spark):
    from sensorlake.operators.sequence import CHUNK, KEY, _cell, slices
    # One reading from 1970 far before all others.
    times = spark.range(5000).select(F.lit("made-up").alias("k"), F.timestamp_seconds(
        F.when(F.col("id") == 0, 0).otherwise(1_740_000_000 + F.col("id") * 10)).alias("t"))
    packed = times.withColumn(KEY, F.struct("k"))
    placed = packed.withColumn("_cell", _cell(F.col("t"), packed.schema["t"].dataType)).join(
        slices(packed, "t", 500), [KEY, "_cell"])
    sizes = [r["count"] for r in placed.groupBy(CHUNK).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) <= 510


def test_sliding_windows_spread_sums_not_readings(spark):
    report = bronze_reports.sliding_window_report(spark.createDataFrame([], schemas.CURATED))
    plan = report._jdf.queryExecution().analyzed().toString()
    assert plan.index("Expand") < plan.rindex("Aggregate")
