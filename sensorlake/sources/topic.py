"""Message topic streams.

With ``fmt="kafka"`` the stream subscribes to a Kafka topic (the Kafka connector
must be on the classpath).  Any other format reads a folder of files that hold
Kafka's envelope columns (key, value, topic, partition, offset, timestamp,
timestampType); that stand-in keeps decoding and recovery testable without a broker.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas

DEFAULT_TOPIC = "sensor_feed"
EARLIEST = -2


def topic_stream(spark: SparkSession, location: str, topic: str | None = DEFAULT_TOPIC, fmt: str = "kafka",
                 starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                 max_files_per_trigger: int | None = None, fail_on_data_loss: bool = True) -> DataFrame:
    """Raw envelopes of ``topic``, or of all topics for None.  For Kafka, ``location`` is
    the bootstrap server list and a new query starts at ``starting_offsets`` (an existing
    checkpoint wins); for files, ``location`` is the folder of envelope files.

    Offsets that the broker no longer holds end the query with an error, unless
    ``fail_on_data_loss`` is false."""
    if fmt == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", location)
                  .option("subscribePattern" if topic is None else "subscribe", topic or ".*")
                  .option("startingOffsets", starting_offsets)
                  .option("failOnDataLoss", str(fail_on_data_loss).lower()))
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load()
    reader = spark.readStream.format(fmt).schema(schemas.ENVELOPE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    envelopes = reader.load(location)
    return envelopes if topic is None else envelopes.where(F.col("topic") == topic)


def starting_offsets(starts: DataFrame) -> dict[str, dict[str, int]]:
    """Kafka's start offsets by topic and partition from a table of (topic, partition,
    start_offset).  The table has one row per topic partition, so collecting it is
    bounded by the partition count."""
    offsets: dict[str, dict[str, int]] = {}
    for row in starts.select("topic", "partition", "start_offset").collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = int(row["start_offset"])
    return offsets


def replay_options(starts: DataFrame) -> dict[str, str]:
    """Kafka options that read exactly the partitions that have a start."""
    offsets = starting_offsets(starts)
    assigned = {topic: [int(p) for p in partitions] for topic, partitions in offsets.items()}
    return {"assign": json.dumps(assigned), "startingOffsets": json.dumps(offsets)}


def replay_table(spark: SparkSession, location: str, starts: DataFrame, fmt: str = "kafka") -> DataFrame:
    """The same envelopes as :func:`replay_stream`, up to the present end of the topic."""
    if fmt == "kafka":
        return (spark.read.format("kafka").option("kafka.bootstrap.servers", location)
                .options(**replay_options(starts)).load())
    return from_starts(spark.read.format(fmt).schema(schemas.ENVELOPE).load(location), starts)


def from_starts(envelopes: DataFrame, starts: DataFrame) -> DataFrame:
    """``starts`` has a row for each topic partition, so it may be broadcast at any size of
    the topic."""
    bounds = F.broadcast(starts.select("topic", "partition", F.col("start_offset").alias("_start")))
    keep = (F.col("_start") == EARLIEST) | (F.col("offset") >= F.col("_start"))
    return envelopes.join(bounds, ["topic", "partition"]).where(keep).drop("_start")


def replay_stream(spark: SparkSession, location: str, starts: DataFrame, fmt: str = "kafka",
                  fail_on_data_loss: bool = True) -> DataFrame:
    """Envelopes from each listed partition's start offset (inclusive; -2 for the
    earliest held).  Partitions without a start are not read."""
    if fmt == "kafka":
        return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", location)
                .options(**replay_options(starts)).option("failOnDataLoss", str(fail_on_data_loss).lower()).load())
    return from_starts(topic_stream(spark, location, None, fmt), starts)
