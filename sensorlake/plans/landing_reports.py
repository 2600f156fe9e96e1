"""Reports over the landing folder, seen as a table of lines (``landing_lines``).

They apply the ingestion rules of the Bronze job (:mod:`sensorlake.operators.records`)
to a snapshot of the folder, so that what ingestion keeps, rejects or ignores can be
inspected without running the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions import json as J
from sensorlake.functions.text import is_hidden_name
from sensorlake.functions.time import seconds_between
from sensorlake.operators import records as R
from sensorlake.plans.common import lake
from sensorlake.sources.tables import LANDING_LINES


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return lake(spark, root, LANDING_LINES)


def consumed_records(lines: DataFrame) -> DataFrame:
    """Record rows (placeholders included) of the file versions ingestion consumes."""
    return R.landing_records(R.consumed_versions(lines))


def landing_parse_report(lines: DataFrame) -> DataFrame:
    recs = consumed_records(lines).where("is_record")
    return recs.select("path", "line_no", "element", "sensor_id", "temperature", "humidity", "event_time")


def landing_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every landing record under the Wide fields, rejected ones included."""
    return landing_parse_report(_landing(spark, root))


def ingest_audit_report(lines: DataFrame) -> DataFrame:
    return R.count_outcomes(consumed_records(lines), R.WIDE_OUTCOMES)


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Landing records per outcome: malformed, missing_sensor_id, bad_event_time,
    accepted (always four rows)."""
    return ingest_audit_report(_landing(spark, root))


def quarantine_of(records: DataFrame) -> DataFrame:
    """Rejected records with their file, line, position, full text and reason."""
    return (records.where(F.col("outcome").isNotNull() & (F.col("outcome") != R.ACCEPTED))
            .select("path", "line_no", "element", "line", F.col("outcome").alias("reason")))


def reject_quarantine_report(lines: DataFrame) -> DataFrame:
    return quarantine_of(consumed_records(lines))


def reject_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Every landing record Bronze ingestion rejects, with its reason."""
    return reject_quarantine_report(_landing(spark, root))


def file_stats_report(lines: DataFrame) -> DataFrame:
    recs = consumed_records(lines)
    accepted = F.col("outcome") == R.ACCEPTED
    ts = F.when(accepted, F.col("event_time_ts"))
    stats = recs.groupBy("path", "modified").agg(
        F.count_if("first_of_line").alias("lines"), F.count_if("is_record").alias("records"),
        F.count_if(accepted).alias("accepted"),
        F.min(ts).alias("first_event_time"), F.max(ts).alias("last_event_time"))
    return stats.select("path", "modified", "lines", "records", "accepted",
                        (F.col("records") - F.col("accepted")).alias("rejected"),
                        "first_event_time", "last_event_time")


def file_ingest_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per consumed landing file: lines, records, accepted and rejected, time span."""
    return file_stats_report(_landing(spark, root))


def bad_time_formats_report(lines: DataFrame) -> DataFrame:
    return (consumed_records(lines).where(F.col("outcome") == R.BAD_EVENT_TIME)
            .groupBy(F.col("event_time").alias("event_time_text")).agg(F.count("*").alias("records")))


def bad_time_formats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct event_time texts that failed to parse, with their counts."""
    return bad_time_formats_report(_landing(spark, root))


def unknown_fields_report(lines: DataFrame) -> DataFrame:
    recs = consumed_records(lines).where(F.col("outcome").isNotNull() & (F.col("outcome") != R.MALFORMED))
    keys = recs.select(F.explode(J.object_keys(F.col("record"))).alias("field"))
    return (keys.where(~F.col("field").isin(R.WIDE_FIELDS))
            .groupBy("field").agg(F.count("*").alias("records")))


def unknown_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level JSON field names that the fixed Wide schema ignores."""
    return unknown_fields_report(_landing(spark, root))


def content_signatures(lines: DataFrame) -> DataFrame:
    """One row per file version with a signature of its content.

    Two files have the same content when their lines are equal one by one.  The
    signature combines the line count with order-sensitive sums of 64-bit hashes of
    (line number, text), split in 32-bit halves so the sums cannot overflow.  It is
    an algebraic aggregate, so a file with very many lines is combined map-side.
    """
    h1 = F.xxhash64(F.lit(1), F.col("line_no"), F.col("line"))
    h2 = F.xxhash64(F.lit(2), F.col("line_no"), F.col("line"))
    low = F.lit(0xFFFFFFFF)
    return lines.groupBy("path", "modified").agg(
        F.count("*").alias("lines"),
        F.struct(F.count("*"),
                 F.sum(F.shiftrightunsigned(h1, 32)), F.sum(h1.bitwiseAND(low)),
                 F.sum(F.shiftrightunsigned(h2, 32)), F.sum(h2.bitwiseAND(low))).alias("signature"))


def redelivered_report(lines: DataFrame) -> DataFrame:
    consumed = R.consumed_versions(lines)
    files = content_signatures(consumed)
    originals = files.groupBy("signature").agg(
        F.min_by("path", F.struct("modified", "path")).alias("original_path"),
        F.min("modified").alias("_original_modified"),
        F.count("*").alias("_copies")).where(F.col("_copies") > 1)
    copies = (files.join(originals, "signature")
              .where(F.col("modified") > F.col("_original_modified"))
              .select("path", "modified", "original_path", "lines"))
    # Confirm equal content line by line against the original, so a hash collision
    # can never report a false copy.
    mine = consumed.select("path", "line_no", "line")
    theirs = consumed.select(F.col("path").alias("original_path"), "line_no", F.col("line").alias("_orig_line"))
    pairs = copies.select("path", "original_path").join(mine, "path").join(theirs, ["original_path", "line_no"])
    confirmed = (pairs.groupBy("path").agg(F.count_if(F.col("line") == F.col("_orig_line")).alias("_same")))
    # Only the copies' lines are parsed to count the rows they added.
    copy_lines = consumed.join(copies.select("path"), "path", "left_semi")
    accepted = (R.landing_records(copy_lines).groupBy("path")
                .agg(F.count_if(F.col("outcome") == R.ACCEPTED).alias("added_rows")))
    return (copies.join(confirmed, "path").where(F.col("_same") == F.col("lines"))
            .join(accepted, "path", "left")
            .select("path", "original_path", "lines", F.coalesce("added_rows", F.lit(0)).alias("added_rows")))


def redelivered_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing files that repeat an earlier file's content under a new name."""
    return redelivered_report(_landing(spark, root))


def edited_files_report(lines: DataFrame) -> DataFrame:
    visible = lines.where(~is_hidden_name(F.col("path")))
    versions = visible.groupBy("path").agg(
        F.count_distinct("modified").alias("versions"),
        F.min("modified").alias("first_modified"), F.max("modified").alias("last_modified"))
    edited = versions.where(F.col("versions") > 1)
    later = (visible.join(edited.select("path", "first_modified"), "path")
             .where(F.col("modified") > F.col("first_modified")))
    first = (visible.join(edited.select("path", F.col("first_modified").alias("modified")), ["path", "modified"])
             .select("path", "line_no", F.col("line").alias("_first_line")))
    ignored = (later.join(first, ["path", "line_no"], "left")
               .groupBy("path").agg(F.count_if(F.col("_first_line").isNull()
                                               | (F.col("_first_line") != F.col("line"))).alias("ignored_lines")))
    return (edited.join(ignored, "path", "left")
            .select("path", "versions", "first_modified", "last_modified",
                    F.coalesce("ignored_lines", F.lit(0)).alias("ignored_lines")))


def edited_files(spark: SparkSession, root: str) -> DataFrame:
    """Landing paths rewritten after being consumed; their edits are ignored."""
    return edited_files_report(_landing(spark, root))


def file_latency_report(lines: DataFrame) -> DataFrame:
    stats = file_stats_report(lines)
    lag = seconds_between(F.col("modified"), F.col("last_event_time"))
    return stats.select("path", "modified", "accepted", "last_event_time", lag.alias("latency_seconds"))


def landing_file_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per consumed landing file: how long after its newest accepted reading the
    file appeared (whole seconds, rounded down; NULL when nothing was accepted)."""
    return file_latency_report(_landing(spark, root))
