"""Streaming jobs: recovery, file rules, stream-equals-batch, sinks and plans."""

import datetime as dt
import json
import os
import shutil

import pytest
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.operators import records as R
from sensorlake.sinks.tables import read_back
from sensorlake.session import configure

# Made-up readings for the tests.
GOOD = [{"sensor_id": f"made-up-{n % 4}", "temperature": float(n), "humidity": 60.0 - n,
         "event_time": f"2025-03-0{1 + n // 3} 1{n}:30:00"} for n in range(6)]
# Made-up faulty lines covering the parsing rules.
ODD_LINES = [
    '{"sensor_id": "S-9", "temperature": 20, "event_time": "2025-03-03 00:00:00"}',
    '{"sensor_id": 7, "temperature": "hot", "humidity": "21.5", "event_time": "2025-03-03 00:00:01"}',
    '{"sensor_id": "", "temperature": "NaN", "humidity": true, "event_time": "2025-03-03 00:00:02", "fw": "v1"}',
    '{"Sensor_ID": "S-9", "event_time": "2025-03-03 00:00:03"}',
    '{"sensor_id": "S-9", "event_time": "2025-3-3 00:00:04"}',
    '{"sensor_id": "S-9", "event_time": " 2025-03-03 00:00:05"}',
    '{"sensor_id": "S-9", "event_time": "2024-02-30 00:00:00"}',
    '{"sensor_id": "S-9", "event_time": "2025-03-03T00:00:06Z"}',
    '{"sensor_id": null, "event_time": "2025-03-03 00:00:07"}',
    '{"sensor_id": "S-9", "temperature": 1',
    'not json', 'null', '', '   ', '\t',
    '[{"sensor_id": "S-8", "event_time": "2025-03-03 00:00:08"}, {"sensor_id": "S-8", "event_time": "2025-03-03 00:00:09"}]',
    '[1, {"sensor_id": "S-7", "event_time": "2025-03-03 00:00:10"}]',
    '[]',
    '{"sensor_id": "S-9", "temperature": 21.5, "event_time": "2025-03-03 00:00:11"}',
    '{"sensor_id": "S-9", "temperature": 21.5, "event_time": "2025-03-03 00:00:11"}',
]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write("\n".join(json.dumps(x) if isinstance(x, dict) else x for x in lines) + "\n")


def _envelopes(spark, rows):
    return spark.createDataFrame(rows, schemas.ENVELOPE)


def test_ingest_plans_do_not_shuffle_or_run_python(spark, workdir):
    _write(f"{workdir}/landing", "a.json", ODD_LINES)
    lines = spark.read.text(f"{workdir}/landing").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("modified"),
        F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line"))
    plans = [R.curate(R.landing_records(lines)),
             R.curate(R.decode_messages(_envelopes(spark, [(None, b"{}", "t", 0, 0, dt.datetime(2025, 1, 1), 0)])))]
    for df in plans:
        plan = df._jdf.queryExecution().executedPlan().toString()
        for marker in ("Exchange", "PythonUDF", "BatchEvalPython", "ArrowEvalPython"):
            assert marker not in plan, plan


def _bronze_file(spark, folder, name, rows, mtime):
    df = spark.createDataFrame(rows, schemas.CURATED).coalesce(1)
    out = f"{folder}/{name}"
    df.write.parquet(out)
    for f in os.listdir(out):
        os.utime(os.path.join(out, f), (mtime, mtime))
        if f.endswith(".parquet"):
            os.rename(os.path.join(out, f), os.path.join(folder, f"{name}.parquet"))
            os.utime(os.path.join(folder, f"{name}.parquet"), (mtime, mtime))


def _reading(minute, sensor="S-1", hour=10):
    t = dt.datetime(2025, 3, 1, hour, minute)
    return (sensor, 20.0, 40.0, t, t, t.date())


def test_many_files_are_listed_in_few_tasks(spark, workdir):
    configure(spark)
    paths = [f"{workdir}/{i}.txt" for i in range(60)]
    for path in paths:
        with open(path, "w", encoding="utf-8") as handle:
            handle.write("x\n")
    context = spark.sparkContext
    context.setJobGroup("listing", "list files")
    spark.read.text(paths)
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup("listing") for stage in tracker.getJobInfo(job).stageIds]
    assert stages and all(tracker.getStageInfo(stage).numTasks <= 16 for stage in stages)
