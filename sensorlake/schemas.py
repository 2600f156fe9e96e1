"""Schemas of the lake's inputs and tables.

Stream schemas are fixed and all-nullable: a file or message is never allowed to
change them.
"""

from pyspark.sql.types import (
    BinaryType, DateType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType, TimestampType,
)

# One Wide sensor event, as sent by the wide-format producers.
WIDE = StructType([
    StructField("sensor_id", StringType()),
    StructField("temperature", DoubleType()),
    StructField("humidity", DoubleType()),
    StructField("event_time", StringType()),
])

# Bronze and Silver tables: Wide with a parsed time, the batch's processing time and
# the event's UTC calendar day.
CURATED = StructType([
    StructField("sensor_id", StringType()),
    StructField("temperature", DoubleType()),
    StructField("humidity", DoubleType()),
    StructField("event_time", TimestampType()),
    StructField("ingest_time", TimestampType()),
    StructField("day", DateType()),
])

# Silver rows reread from the topic, and Bronze rows rebuilt from files, with their origin.
REPROCESSED = StructType([StructField("topic", StringType()), StructField("partition", IntegerType()),
                          StructField("offset", LongType()), *CURATED.fields])
REBUILT = StructType([StructField("path", StringType()), *CURATED.fields])

# The round-trip table: Curated without ingest_time.
SMOKE = StructType([f for f in CURATED.fields if f.name != "ingest_time"])

# One narrow reading: a single measure of a typed device at a location.
NARROW = StructType([
    StructField("timestamp", StringType()),
    StructField("device_id", StringType()),
    StructField("building", StringType()),
    StructField("floor", IntegerType()),
    StructField("type", StringType()),
    StructField("value", DoubleType()),
    StructField("unit", StringType()),
])

CURATED_NARROW = StructType([
    StructField("device_id", StringType()),
    StructField("building", StringType()),
    StructField("floor", IntegerType()),
    StructField("type", StringType()),
    StructField("value", DoubleType()),
    StructField("unit", StringType()),
    StructField("event_time", TimestampType()),
    StructField("ingest_time", TimestampType()),
    StructField("day", DateType()),
])

# A message topic record, as the Kafka source yields it.
ENVELOPE = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# The topic inspection view: envelope with key and value as text.
INSPECT = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key_str", StringType()),
    StructField("value_str", StringType()),
    StructField("timestamp", TimestampType()),
])

# A landing folder seen as a table: one row per line of a file version.
LANDING_LINES = StructType([
    StructField("path", StringType()),
    StructField("modified", TimestampType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])
