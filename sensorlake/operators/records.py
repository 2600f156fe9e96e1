"""From raw lines and messages to validated sensor records.

The same transforms serve a streaming job and a batch report: they take a DataFrame
of lines (or of message envelopes) and add columns, so batch and stream cannot drift
apart.  Each record gets an ``outcome``: the first failing check, or ``accepted``.

Landing lines: a line holds one JSON object, or a top-level array whose elements are
records each; a blank line holds no record.  Checks, first match wins:

- ``malformed``           the record is not a JSON object
- ``missing_sensor_id``   the exact-case field ``sensor_id`` is absent or null
- ``bad_event_time``      ``event_time`` is not a string of the form
                          ``yyyy-MM-dd HH:mm:ss`` naming a real UTC time
- ``accepted``            everything else; measures never reject a record

Measures take JSON numbers or the string "NaN"; any other value becomes NULL and the
record stays.  ``sensor_id`` keeps a string as sent and takes other values as their
JSON text (the number 7 gives "7").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import json as J
from sensorlake.functions.text import is_blank, is_hidden_name, utf8_text
from sensorlake.functions.time import event_day, ingest_stamp, parse_event_time, parse_zoned_time

MALFORMED = "malformed"
MISSING_SENSOR_ID = "missing_sensor_id"
BAD_EVENT_TIME = "bad_event_time"
ACCEPTED = "accepted"
EMPTY_VALUE = "empty_value"
MISSING_DEVICE_ID = "missing_device_id"
BAD_TIMESTAMP = "bad_timestamp"

WIDE_OUTCOMES = [MALFORMED, MISSING_SENSOR_ID, BAD_EVENT_TIME, ACCEPTED]
TOPIC_OUTCOMES = [EMPTY_VALUE, MALFORMED, MISSING_SENSOR_ID, BAD_EVENT_TIME, ACCEPTED]
NARROW_OUTCOMES = [MALFORMED, MISSING_DEVICE_ID, BAD_TIMESTAMP, ACCEPTED]

WIDE_FIELDS = ["sensor_id", "temperature", "humidity", "event_time"]


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pass rows through a one-element generator, so each row's columns are computed
    once.  Without it, a later filter on a derived column (such as ``outcome``) is
    pushed below the projections with the whole parsing chain inlined into its
    condition, and the parse runs twice for every kept record."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))


def consumed_versions(lines: DataFrame) -> DataFrame:
    """Lines of the files a folder stream consumes.

    A file is identified by its path.  Hidden or in-flight names (base name starting
    with '.' or '_') are skipped, and a path that was rewritten counts once, in its
    earliest-modified version: a file stream never reads a path twice.  The same lines
    under a new path count again.

    The per-path minimum is a partial aggregation, so a file with a huge number of
    lines does not gather in one task; the semi join is broadcast by adaptive
    execution when the list of files measures small, and split on skew otherwise.
    """
    visible = lines.where(~is_hidden_name(F.col("path")))
    first = visible.groupBy("path").agg(F.min("modified").alias("modified"))
    return visible.join(first, ["path", "modified"], "left_semi")


def latest_versions(lines: DataFrame) -> DataFrame:
    """Lines of every visible path in its latest-modified version."""
    visible = lines.where(~is_hidden_name(F.col("path")))
    last = visible.groupBy("path").agg(F.max("modified").alias("modified"))
    return visible.join(last, ["path", "modified"], "left_semi")


def _piece(element: Column, record: Column, is_record: bool) -> Column:
    return F.struct(element.alias("element"), record.alias("record"),
                    F.lit(is_record).alias("is_record"))


def split_records(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """One row per record of each line, plus one placeholder row for a line that
    holds none (blank, or an empty array), so that line counts survive.

    Adds ``element`` (1-based position in a top-level array, else NULL), ``record``
    (the record as a VARIANT; NULL when the text is not JSON), ``is_record`` and
    ``first_of_line`` (true on exactly one row per line).
    """
    doc_text = F.col(text_col)
    parsed = lines.withColumn("_doc", J.parse(doc_text))
    parsed = parsed.withColumn("_items", J.elements(F.col("_doc")))
    doc, items = F.col("_doc"), F.col("_items")
    no_int = F.lit(None).cast("int")
    no_record = F.array(_piece(no_int, F.lit(None).cast("variant"), False))
    one = F.array(_piece(no_int, doc, True))
    pieces = (F.when(doc.isNull(), F.when(is_blank(doc_text), no_record).otherwise(one))
              .when(items.isNull(), one)
              .when(F.size(items) > 0, F.transform(items, lambda e, i: _piece(i + 1, e, True)))
              .otherwise(no_record))
    out = parsed.select(*[F.col(c) for c in lines.columns], F.inline(pieces))
    return out.withColumn("first_of_line", F.col("element").isNull() | (F.col("element") == 1))


def wide_fields(records: DataFrame) -> DataFrame:
    """Adds the Wide fields read from ``record``, the parsed ``event_time_ts``, the
    raw ``event_time`` text and the ``outcome`` (NULL on placeholder rows)."""
    staged = _field_kinds(records, {"_sid": "sensor_id", "_temp": "temperature", "_hum": "humidity",
                                    "_time": "event_time"})

    def typed_field(name, rule):
        return rule(F.col(name), F.col(f"{name}_k"))

    typed = staged.select(
        *[F.col(c) for c in records.columns], "_is_object",
        typed_field("_sid", J.as_text).alias("sensor_id"),
        typed_field("_temp", J.as_measure).alias("temperature"),
        typed_field("_hum", J.as_measure).alias("humidity"),
        typed_field("_time", J.as_string).alias("event_time"),
    ).withColumn("event_time_ts", parse_event_time(F.col("event_time")))
    outcome = (F.when(~F.col("is_record"), F.lit(None).cast("string"))
               .when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit(MALFORMED))
               .when(F.col("sensor_id").isNull(), F.lit(MISSING_SENSOR_ID))
               .when(F.col("event_time_ts").isNull(), F.lit(BAD_EVENT_TIME))
               .otherwise(F.lit(ACCEPTED)))
    return evaluate_once(typed.withColumn("outcome", outcome).drop("_is_object"))


def _field_kinds(records: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Adds, for each alias -> JSON field name, the field's value (``alias``) and its
    JSON kind (``alias_k``), plus ``_is_object``.  Kinds get columns of their own so
    the typing rules read them instead of recomputing them per branch."""
    rec = F.col("record")
    with_values = records.select("*", J.is_object(rec).alias("_is_object"),
                                 *[J.field(rec, name).alias(alias) for alias, name in fields.items()])
    return with_values.select("*", *[J.kind(F.col(alias)).alias(f"{alias}_k") for alias in fields])


def landing_records(lines: DataFrame) -> DataFrame:
    """Landing lines -> one row per record (placeholders included) with Wide fields
    and outcomes.  Apply :func:`consumed_versions` first for a folder snapshot."""
    return wide_fields(split_records(lines))


def curate(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Accepted records -> Curated rows (Bronze/Silver schema), after the columns that say
    where each record comes from, if ``keep`` names any.

    ``ingest_time`` is the processing time, one value per micro-batch; ``day`` is the
    event's day, not the arrival's.
    """
    return (records.where(F.col("outcome") == ACCEPTED)
            .select(*keep, "sensor_id", "temperature", "humidity",
                    F.col("event_time_ts").alias("event_time"),
                    ingest_stamp().alias("ingest_time"),
                    event_day(F.col("event_time_ts")).alias("day")))


def decode_messages(envelope: DataFrame) -> DataFrame:
    """Topic records -> Wide fields and outcome per record, envelope kept.

    The value must be UTF-8 text of one JSON object: NULL or zero-length values are
    ``empty_value``; junk bytes, top-level arrays and other JSON are ``malformed``.
    """
    value = F.col("value")
    empty = value.isNull() | (F.octet_length(value) == 0)
    doc = envelope.select("*", empty.alias("_empty"),
                          J.parse(utf8_text(value)).alias("record"),
                          F.lit(True).alias("is_record"))
    fields = wide_fields(doc)
    outcome = F.when(F.col("_empty"), F.lit(EMPTY_VALUE)).otherwise(F.col("outcome"))
    return evaluate_once(fields.withColumn("outcome", outcome).drop("_empty", "is_record"))


def narrow_fields(records: DataFrame) -> DataFrame:
    """Adds the Narrow fields, the parsed ``event_time`` and the ``outcome``.

    device_id, building, type and unit keep strings as sent (other values as JSON
    text); floor takes a JSON integer, value a JSON number, else NULL.  A record is
    accepted when device_id is present and ``timestamp`` is ISO-8601 with 'Z' or a
    ±HH:mm offset naming a real time.
    """
    names = ["timestamp", "device_id", "building", "floor", "type", "value", "unit"]
    staged = _field_kinds(records, {f"_{n}": n for n in names})

    def typed_field(name, rule):
        return rule(F.col(f"_{name}"), F.col(f"_{name}_k")).alias(name)

    typed = staged.select(
        *[F.col(c) for c in records.columns], "_is_object",
        typed_field("device_id", J.as_text), typed_field("building", J.as_text),
        typed_field("floor", J.as_int), typed_field("type", J.as_text),
        typed_field("value", J.as_number), typed_field("unit", J.as_text),
        typed_field("timestamp", J.as_string),
    ).withColumn("event_time", parse_zoned_time(F.col("timestamp")))
    outcome = (F.when(~F.col("is_record"), F.lit(None).cast("string"))
               .when(~F.coalesce(F.col("_is_object"), F.lit(False)), F.lit(MALFORMED))
               .when(F.col("device_id").isNull(), F.lit(MISSING_DEVICE_ID))
               .when(F.col("event_time").isNull(), F.lit(BAD_TIMESTAMP))
               .otherwise(F.lit(ACCEPTED)))
    return evaluate_once(typed.withColumn("outcome", outcome).drop("_is_object"))


def narrow_records(lines: DataFrame) -> DataFrame:
    """Narrow lines -> one row per record (placeholders included) with outcomes."""
    return narrow_fields(split_records(lines))


def curate_narrow(records: DataFrame) -> DataFrame:
    """Accepted narrow records -> the curated narrow table's rows."""
    return (records.where(F.col("outcome") == ACCEPTED)
            .select("device_id", "building", "floor", "type", "value", "unit", "event_time",
                    ingest_stamp().alias("ingest_time"),
                    event_day(F.col("event_time")).alias("day")))


def count_outcomes(records: DataFrame, outcomes: list[str]) -> DataFrame:
    """Record counts per outcome, one row for every outcome in ``outcomes`` (0 allowed).

    The counts come from one global aggregation with a conditional count per outcome
    (partial aggregation, no shuffle of records), then are unpivoted into rows.
    """
    counts = records.where(F.col("outcome").isNotNull()).agg(
        *[F.count_if(F.col("outcome") == o).alias(o) for o in outcomes])
    stacked = ", ".join(f"'{o}', `{o}`" for o in outcomes)
    return counts.selectExpr(f"stack({len(outcomes)}, {stacked}) as (outcome, n)")
