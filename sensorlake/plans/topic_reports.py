"""Reports over the sensor topic, read as a table of envelopes (``topic_messages``),
and over the two curated sources together.

Message order holds only within a partition, so results are sets of rows; where a
report walks offsets in order, it does so per partition with windows (one task per
partition of the topic, like the topic's own consumers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.text import decode_bytes
from sensorlake.functions.time import event_day, seconds_between
from sensorlake.operators import records as R
from sensorlake.operators.sequence import islands, with_previous, with_running_max
from sensorlake.plans.common import lake
from sensorlake.plans.landing_reports import consumed_records
from sensorlake.session import fresh_dir
from sensorlake.sinks import fs
from sensorlake.sources.tables import LANDING_LINES, REPLAY_STARTS, SILVER_BATCHES, TOPIC_MESSAGES
from sensorlake.sources.topic import DEFAULT_TOPIC

# Replay start meaning "from the earliest record held".
EARLIEST = -2
# Offsets per bin when records are matched with the ranges that micro-batches read.
BIN_OFFSETS = 1024


def _topic(spark: SparkSession, root: str) -> DataFrame:
    return lake(spark, root, TOPIC_MESSAGES)


def inspect_view(envelope: DataFrame) -> DataFrame:
    """Envelope with key and value as text; no record is dropped."""
    return envelope.select("topic", "partition", "offset",
                           decode_bytes(F.col("key")).alias("key_str"),
                           decode_bytes(F.col("value")).alias("value_str"), "timestamp")


def topic_inspect_batch(spark: SparkSession, root: str) -> DataFrame:
    """The topic inspection view over a snapshot of the topic."""
    return inspect_view(_topic(spark, root))


def topic_decode_report(envelope: DataFrame) -> DataFrame:
    return R.decode_messages(envelope).select("topic", "partition", "offset", "sensor_id",
                                              "temperature", "humidity", "event_time")


def topic_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record's value decoded into Wide fields, without filtering."""
    return topic_decode_report(_topic(spark, root))


def topic_audit_report(envelope: DataFrame) -> DataFrame:
    return R.count_outcomes(R.decode_messages(envelope), R.TOPIC_OUTCOMES)


def topic_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Topic records per outcome: empty_value, malformed, missing_sensor_id,
    bad_event_time, accepted (always five rows)."""
    return topic_audit_report(_topic(spark, root))


def partition_offsets_report(envelope: DataFrame) -> DataFrame:
    agg = envelope.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count("*").alias("records"))
    return agg.withColumn("missing_offsets",
                          F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))


def partition_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: first and last offset, records and missing offsets."""
    return partition_offsets_report(_topic(spark, root))


def offset_gaps_report(envelope: DataFrame) -> DataFrame:
    held = envelope.select("topic", "partition", "offset").distinct()
    prev = with_previous(held, ["topic", "partition"], "offset")
    return (prev.where(F.col("offset") > F.col("prev_offset") + 1)
            .select("topic", "partition", (F.col("prev_offset") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"),
                    (F.col("offset") - F.col("prev_offset") - 1).alias("missing")))


def offset_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Each run of missing offsets inside a topic partition."""
    return offset_gaps_report(_topic(spark, root))


def retry_duplicates_report(envelope: DataFrame) -> DataFrame:
    records = (envelope.where(F.col("value").isNotNull())
               .select("topic", "partition", "offset", "key", "value").alias("r"))
    groups = ["topic", "partition", "key", "value"]
    firsts = (records.groupBy(*groups).agg(F.min("offset").alias("first_offset"), F.count("*").alias("copies"))
              .where(F.col("copies") > 1).alias("g"))
    on = [F.col(f"r.{c}").eqNullSafe(F.col(f"g.{c}")) for c in groups]
    matched = records.join(firsts, on)
    return (matched.where(F.col("r.offset") > F.col("g.first_offset"))
            .select("r.topic", "r.partition", "r.offset", "g.first_offset", "g.copies"))


def retry_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Topic records repeating an earlier record of the same partition byte for byte.

    Records are grouped on their exact key and value bytes (NULL keys together), so
    a record is never compared with all others of its partition.
    """
    return retry_duplicates_report(_topic(spark, root))


def key_skew_report(envelope: DataFrame) -> DataFrame:
    total = envelope.select(F.count("*")).scalar()
    agg = envelope.groupBy("key").agg(F.count("*").alias("records"),
                                      F.count_distinct("partition").alias("partitions"))
    return agg.select(decode_bytes(F.col("key")).alias("key_str"), "records", "partitions",
                      (F.col("records") / total).alias("share"))


def key_skew(spark: SparkSession, root: str) -> DataFrame:
    """How topic records spread over message keys and partitions."""
    return key_skew_report(_topic(spark, root))


def replay_report(envelope: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after each partition's start offset (-2: from the earliest).

    ``starts`` has one row per topic partition, so it is broadcast; its size is
    bounded by the topic's partition count, not by the data.
    """
    bounds = F.broadcast(starts.select("topic", "partition", F.col("start_offset").alias("_start")))
    joined = envelope.join(bounds, ["topic", "partition"])
    keep = (F.col("_start") == EARLIEST) | (F.col("offset") >= F.col("_start"))
    return joined.where(keep).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def replay_from_offset(spark: SparkSession, root: str) -> DataFrame:
    """Topic records from the given inclusive offset of each partition."""
    return replay_report(_topic(spark, root), lake(spark, root, REPLAY_STARTS))


def silver_messages(envelope: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded records of the one topic that the Silver job reads."""
    return R.decode_messages(envelope.where(F.col("topic") == topic))


def accepted_messages(envelope: DataFrame) -> DataFrame:
    """Topic records the Silver job keeps, with their envelope and parsed time."""
    return silver_messages(envelope).where(F.col("outcome") == R.ACCEPTED)


def producer_lag_report(envelope: DataFrame, threshold_seconds: int = 600) -> DataFrame:
    acc = accepted_messages(envelope)
    lag = seconds_between(F.col("timestamp"), F.col("event_time_ts"))
    return (acc.select(event_day(F.col("event_time_ts")).alias("day"), lag.alias("_lag"))
            .groupBy("day").agg(F.count("*").alias("records"),
                                F.count_if(F.col("_lag") > threshold_seconds).alias("late_records"),
                                F.max("_lag").alias("max_lag_seconds")))


def producer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: accepted topic records produced over ten minutes late."""
    return producer_lag_report(_topic(spark, root))


def deliveries(records: DataFrame, batches: DataFrame) -> DataFrame:
    """Each record with every micro-batch whose offset range holds it.  Ranges are cut
    into bins of offsets, so that records and ranges meet by equal keys."""
    bins = F.sequence(F.floor(F.col("from_offset") / BIN_OFFSETS), F.floor((F.col("until_offset") - 1) / BIN_OFFSETS))
    ranges = (batches.where("from_offset < until_offset")
              .select("topic", "partition", "batch_id", "started", "from_offset", "until_offset", F.explode(bins).alias("_bin")))
    return (records.withColumn("_bin", F.floor(F.col("offset") / BIN_OFFSETS))
            .join(ranges, ["topic", "partition", "_bin"])
            .where("from_offset <= offset AND offset < until_offset").drop("_bin", "from_offset", "until_offset"))


def late_duplicates_report(envelope: DataFrame, batches: DataFrame) -> DataFrame:
    events = accepted_messages(envelope).select("topic", "partition", "offset", "sensor_id",
                                                F.col("event_time_ts").alias("event_time"))
    delivered = deliveries(events, batches)
    firsts = (delivered.groupBy("sensor_id", "event_time")
              .agg(F.min("started").alias("first_started"), F.max("started").alias("_last"))
              .where("_last > first_started").drop("_last"))
    return (delivered.join(firsts, ["sensor_id", "event_time"]).where("started > first_started")
            .select("topic", "partition", "offset", "batch_id", "sensor_id", "event_time", "started", "first_started",
                    seconds_between(F.col("started"), F.col("first_started")).alias("delay_seconds")))


def silver_late_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Readings that the Silver job delivered again in a later micro-batch, with the delay
    since their first delivery."""
    return late_duplicates_report(_topic(spark, root), lake(spark, root, SILVER_BATCHES))


def unread_ranges_report(envelope: DataFrame, batches: DataFrame) -> DataFrame:
    place = ["topic", "partition"]
    read = deliveries(envelope.select(*place, "offset"), batches).select(*place, "offset").distinct()
    kept = (F.col("outcome") == R.ACCEPTED) & (F.col("topic") == DEFAULT_TOPIC)
    records = (R.decode_messages(envelope).select(*place, "offset", kept.alias("_kept"))
               .join(read.withColumn("_found", F.lit(True)), [*place, "offset"], "left")
               .select(*place, "offset", "_kept", F.col("_found").isNotNull().alias("_read")))
    # Unread neighbours have equally many read records before them.
    runs = islands(records, place, "offset", None, "_read", "_run").where(~F.col("_read")).groupBy(*place, "_run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
        F.count("*").alias("records"), F.count_if("_kept").alias("events"))
    reached = batches.groupBy(*place).agg(F.max("until_offset").alias("_until"))
    return runs.join(reached, place, "left").select(
        *place, "first_offset", "last_offset", "records", "events",
        F.coalesce(F.col("_until") <= F.col("last_offset"), F.lit(True)).alias("pending"))


def unread_topic_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Runs of records that no micro-batch of the Silver job read, and whether the job may
    still come to them."""
    return unread_ranges_report(_topic(spark, root), lake(spark, root, SILVER_BATCHES))


def backlog_report(envelope: DataFrame, batches: DataFrame) -> DataFrame:
    """Offsets do not rise with time, so the newest record known when a batch began is the
    largest offset among all earlier ones.  Records and batch starts of equal time fall
    together before the running maximum is taken."""
    place = ["topic", "partition"]
    moments = envelope.select(*place, F.col("timestamp").alias("started"), "offset").unionByName(
        batches.select(*place, "started", F.lit(None).cast("long").alias("offset"))).groupBy(*place, "started").agg(
        F.max("offset").alias("_held"))
    known = with_running_max(moments, place, "started", None, "_held", "newest_offset").drop("_held")
    behind = F.greatest(F.col("newest_offset") + 1 - F.col("until_offset"), F.lit(0))
    return batches.join(known, [*place, "started"]).select(
        "batch_id", *place, "started", (F.col("until_offset") - F.col("from_offset")).alias("read_offsets"),
        "newest_offset", behind.cast("long").alias("backlog_offsets"))


def silver_backlog(spark: SparkSession, root: str) -> DataFrame:
    """How many offsets the Silver job was behind the topic in each micro-batch."""
    return backlog_report(_topic(spark, root), lake(spark, root, SILVER_BATCHES))


def first_received(envelope: DataFrame) -> DataFrame:
    """One row per (sensor_id, event_time) from the accepted topic records: the
    record with the smallest (timestamp, partition, offset) wins.  A ``min_by``
    aggregate, combined map-side."""
    acc = accepted_messages(envelope)
    order = F.struct("timestamp", "partition", "offset")
    best = acc.groupBy("sensor_id", F.col("event_time_ts").alias("event_time")).agg(
        F.min_by(F.struct("temperature", "humidity"), order).alias("_m"))
    return best.select("sensor_id", "event_time", F.col("_m.temperature").alias("temperature"),
                       F.col("_m.humidity").alias("humidity"), event_day(F.col("event_time")).alias("day"))


def upsert_first_seen(spark: SparkSession, rows: DataFrame, table_path: str, fmt: str = "parquet") -> DataFrame:
    """Insert rows whose (sensor_id, event_time) the table does not hold yet; kept
    rows are never replaced, so a rerun adds nothing.  Delta tables use MERGE; a
    Parquet table gets the new keys appended after an anti join."""
    keys = ["sensor_id", "event_time"]
    if fmt == "delta":
        from delta.tables import DeltaTable  # optional dependency, only for Delta tables
        if not DeltaTable.isDeltaTable(spark, table_path):
            rows.write.format("delta").save(table_path)
        else:
            (DeltaTable.forPath(spark, table_path).alias("t")
             .merge(rows.alias("n"), "t.sensor_id <=> n.sensor_id AND t.event_time = n.event_time")
             .whenNotMatchedInsertAll().execute())
        return spark.read.format("delta").load(table_path)
    fresh = rows
    if fs.exists(spark, table_path):
        current = spark.read.format(fmt).schema(rows.schema).load(table_path)
        fresh = rows.join(current.select(*keys), keys, "left_anti")
    fresh.write.format(fmt).mode("append").save(table_path)
    return spark.read.format(fmt).schema(rows.schema).load(table_path)


def silver_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Silver events upserted into a table keyed by (sensor_id, event_time), keeping
    the first message received."""
    table = fresh_dir(spark, "silver_dedup") + "/table"
    return upsert_first_seen(spark, first_received(_topic(spark, root)), table)


def curated_union_report(lines: DataFrame, envelope: DataFrame) -> DataFrame:
    files = (consumed_records(lines).where(F.col("outcome") == R.ACCEPTED)
             .select(F.lit("files").alias("source"), "sensor_id", "temperature", "humidity",
                     F.col("event_time_ts").alias("event_time")))
    topic = (accepted_messages(envelope)
             .select(F.lit("topic").alias("source"), "sensor_id", "temperature", "humidity",
                     F.col("event_time_ts").alias("event_time")))
    both = files.unionByName(topic)
    return both.withColumn("day", event_day(F.col("event_time")))


def curated_union(spark: SparkSession, root: str) -> DataFrame:
    """Curated events from the landing files and the topic, tagged by source."""
    return curated_union_report(lake(spark, root, LANDING_LINES), _topic(spark, root))


def source_overlap_report(lines: DataFrame, envelope: DataFrame) -> DataFrame:
    union = curated_union_report(lines, envelope)
    pairs = union.groupBy("sensor_id", "event_time", "day").agg(
        F.max((F.col("source") == "files").cast("int")).alias("_f"),
        F.max((F.col("source") == "topic").cast("int")).alias("_t"))
    return pairs.groupBy("day").agg(
        F.count_if((F.col("_f") == 1) & (F.col("_t") == 0)).alias("only_files"),
        F.count_if((F.col("_f") == 0) & (F.col("_t") == 1)).alias("only_topic"),
        F.count_if((F.col("_f") == 1) & (F.col("_t") == 1)).alias("both"))


def source_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per day, readings found only in the files, only in the topic, or in both."""
    return source_overlap_report(lake(spark, root, LANDING_LINES), _topic(spark, root))



def silver_quality_report_of(envelope: DataFrame) -> DataFrame:
    from sensorlake.plans.bronze_reports import quality_report_of
    return quality_report_of(R.curate(silver_messages(envelope)))


def silver_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the events the Silver job keeps: rows, NULL measures and surplus
    copies of a (sensor, time) pair; the topic twin of ``quality_report``."""
    return silver_quality_report_of(_topic(spark, root))
