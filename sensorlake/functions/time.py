"""Time parsing and derived time columns.

Parsing is strict: a text must have exactly the expected shape and name a real time,
otherwise the result is NULL (never an error, whatever the ANSI setting).  The shape
is checked with a regular expression first, because the datetime parser alone is
lenient about some variants.  Times without a zone are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide event times: zone-less, whole seconds.
WIDE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"
WIDE_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Narrow event times: ISO-8601 with 'Z' or a +HH:mm / -HH:mm offset.
ZONED_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ssXXX"
ZONED_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})$"


def parse_event_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC -> timestamp; NULL for any other text."""
    utc = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(WIDE_TIME_PATTERN + "XXX"))
    return F.when(text.rlike(WIDE_TIME_SHAPE), utc)


def parse_zoned_time(text: Column) -> Column:
    """ISO-8601 time with an explicit zone -> timestamp (the instant); else NULL."""
    return F.when(text.rlike(ZONED_TIME_SHAPE), F.try_to_timestamp(text, F.lit(ZONED_TIME_PATTERN)))


def event_day(ts: Column) -> Column:
    """Calendar day of an event, in the session time zone (UTC for all jobs)."""
    return F.to_date(ts)


def ingest_stamp() -> Column:
    """Processing time; Spark fixes it once per query, so once per micro-batch."""
    return F.current_timestamp()


def seconds_between(later: Column, earlier: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (negative allowed)."""
    micros = F.unix_micros(later) - F.unix_micros(earlier)
    return F.floor(micros / F.lit(1_000_000.0)).cast("long")


def exact_seconds(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, fractions kept."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def time_chunk(ts: Column, seconds: int) -> Column:
    """Index of the fixed-length time chunk holding ``ts``; used to split one key's
    time-ordered sequence into pieces that can be processed in parallel."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")
