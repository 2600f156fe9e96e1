"""Tables built again from their source: Bronze from the landing folder, Silver from the
topic, and the Gold table from both.

Each is written apart from the live tables, and running a job again leaves the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.text import normalize_id
from sensorlake.functions.time import event_day
from sensorlake.operators import records as R
from sensorlake.plans.common import lake
from sensorlake.plans.landing_reports import content_signatures
from sensorlake.plans.topic_reports import accepted_messages, silver_messages
from sensorlake.session import configure, fresh_dir
from sensorlake.sinks import tables as sink
from sensorlake.sources.tables import LANDING_LINES, REPLAY_STARTS, TOPIC_MESSAGES, table_path
from sensorlake.sources.topic import DEFAULT_TOPIC, EARLIEST, replay_table

READING = ["sensor_id", "event_time", "temperature", "humidity"]
TEMPERATURES, HUMIDITIES = (-40, 85), (0, 100)


def current_files(lines: DataFrame) -> DataFrame:
    """Lines of every path's latest version, each content once: of files that are equal
    line by line, the one modified first counts."""
    latest = R.latest_versions(lines)
    first = content_signatures(latest).groupBy("signature").agg(
        F.min(F.struct("modified", "path")).alias("_first")).select("_first.*")
    return latest.join(first, ["path", "modified"], "left_semi")


def rebuilt_rows(lines: DataFrame) -> DataFrame:
    """Bronze rows as the files are now, with the path of their file."""
    return R.curate(R.landing_records(current_files(lines)), keep=("path",))


def rebuild_bronze(spark: SparkSession, lines: DataFrame, target_path: str, fmt: str = "parquet") -> DataFrame:
    """Write Bronze anew from a snapshot of the landing folder."""
    sink.overwrite(rebuilt_rows(lines), target_path, fmt)
    return sink.read_back(spark, target_path, schemas.REBUILT, fmt)


def bronze_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Bronze built again so that edited files count as corrected and redelivered ones once."""
    return rebuild_bronze(spark, lake(spark, root, LANDING_LINES), fresh_dir(spark, "bronze_rebuild") + "/table")


def rebuild_changes(lines: DataFrame) -> DataFrame:
    """Readings that live Bronze and a rebuild hold in different numbers.

    Both are counted in one pass over the files that either of them reads.
    """
    file = ["path", "modified"]
    live, rebuilt = (files.select(*file).distinct().withColumn(name, F.lit(1)) for files, name in
                     ((R.consumed_versions(lines), "_live"), (current_files(lines), "_rebuilt")))
    read = lines.join(live.join(rebuilt, file, "full"), file)
    return (R.landing_records(read).where(F.col("outcome") == R.ACCEPTED)
            .groupBy("sensor_id", F.col("event_time_ts").alias("event_time"), "temperature", "humidity")
            .agg(F.count("_live").alias("live_rows"), F.count("_rebuilt").alias("rebuilt_rows"))
            .where("live_rows != rebuilt_rows")
            .select(*READING, event_day(F.col("event_time")).alias("day"), "live_rows", "rebuilt_rows"))


def bronze_rebuild_changes(spark: SparkSession, root: str) -> DataFrame:
    """What a rebuild changes in live Bronze, written as a table of its own."""
    target = fresh_dir(spark, "bronze_rebuild_changes") + "/table"
    changes = rebuild_changes(lake(spark, root, LANDING_LINES))
    sink.create(changes, target)
    return sink.read_back(spark, target, changes.schema)


def reprocess_silver(spark: SparkSession, location: str, starts: DataFrame, target_path: str,
                     source_format: str = "kafka", fmt: str = "parquet", topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Reread the topic from ``starts`` and write corrected Silver rows to their own table.

    Whatever the table holds from these offsets on is replaced, and rows of earlier
    offsets and of other partitions stay, so each record is there once however often the
    job runs.  A Delta table is changed in place, in one transaction; a Parquet table gets
    a new version folder, to which readers switch once it is complete.  The live Silver
    table and its checkpoint are not touched.
    """
    configure(spark)
    origin = ("topic", "partition", "offset")
    reread = R.curate(silver_messages(replay_table(spark, location, starts, source_format), topic), keep=origin)
    if fmt == "delta":
        parts = [f"(topic = '{row.topic}' AND partition = {row.partition} AND offset >= {row.start_offset})"
                 for row in starts.collect()]
        reread.write.format(fmt).mode("overwrite").option("replaceWhere", " OR ".join(parts)).save(target_path)
        return spark.read.format(fmt).load(target_path)
    held = sink.current_version(spark, target_path, schemas.REPROCESSED)
    if held is not None:
        bounds = F.broadcast(starts.select("topic", "partition", F.col("start_offset").alias("_start")))
        before = held.join(bounds, ["topic", "partition"], "left").where(
            F.col("_start").isNull() | ((F.col("_start") != EARLIEST) & (F.col("offset") < F.col("_start"))))
        reread = before.drop("_start").unionByName(reread)
    return sink.read_back(spark, sink.write_new_version(reread, target_path), schemas.REPROCESSED)


def silver_reprocess(spark: SparkSession, root: str) -> DataFrame:
    """Corrected Silver rows from the given offsets of each partition on."""
    return reprocess_silver(spark, table_path(root, TOPIC_MESSAGES), lake(spark, root, REPLAY_STARTS),
                            fresh_dir(spark, "silver_reprocess") + "/table", "parquet")


def within(value: str, limits: tuple[float, float]) -> Column:
    return F.when(F.col(value).between(*limits), F.col(value))


def gold_rows(lines: DataFrame, envelope: DataFrame) -> DataFrame:
    """One row per sensor and day of the readings found in either feed."""
    columns = ["sensor_id", "event_time_ts", "temperature", "humidity"]
    files = R.landing_records(current_files(lines)).where(F.col("outcome") == R.ACCEPTED).select(
        *columns, F.lit(True).alias("_file"))
    topic = accepted_messages(envelope).select(*columns, F.lit(False).alias("_file"))
    readings = (files.unionByName(topic)
                .groupBy(normalize_id(F.col("sensor_id")).alias("sensor_id"), "event_time_ts")
                .agg(F.max(within("temperature", TEMPERATURES)).alias("_t"), F.max(within("humidity", HUMIDITIES)).alias("_h"),
                     F.max("_file").alias("_in_files"), F.min("_file").alias("_only_files")))
    return readings.groupBy("sensor_id", event_day(F.col("event_time_ts")).alias("day")).agg(
        F.count("*").alias("readings"), F.count_if("_in_files").alias("from_files"),
        F.count_if(~F.col("_only_files")).alias("from_topic"), F.min("_t").alias("min_temperature"),
        F.max("_t").alias("max_temperature"), F.avg("_t").alias("avg_temperature"), F.avg("_h").alias("avg_humidity"))


def build_gold(spark: SparkSession, lines: DataFrame, envelope: DataFrame, target_path: str, fmt: str = "parquet") -> DataFrame:
    """Write the Gold table in partitions by day, replacing what it held."""
    rows = gold_rows(lines, envelope)
    sink.overwrite(rows.hint("rebalance", "day"), target_path, fmt, ["day"])
    return sink.read_back(spark, target_path, rows.schema, fmt)


def gold_sensor_days(spark: SparkSession, root: str) -> DataFrame:
    """The Gold table: clean daily figures of every sensor, each reading counted once."""
    return build_gold(spark, lake(spark, root, LANDING_LINES), lake(spark, root, TOPIC_MESSAGES),
                      fresh_dir(spark, "gold_sensor_days") + "/table")
