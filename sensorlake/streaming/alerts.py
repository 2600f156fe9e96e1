"""Alerts raised while Bronze is being filled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from sensorlake.session import configure
from sensorlake.streaming.control import start_append, use_disk_state
from sensorlake.streaming.downstream import table_stream

SILENCE_SECONDS = 21_600
ALERTS = "sensor_id string, last_event_time timestamp, silent_from timestamp"
STATE = StructType([StructField("until", LongType()), StructField("silent", BooleanType())])


def joined(spans: np.ndarray) -> np.ndarray:
    """(begin, end) rows that touch become one."""
    spans = spans[np.argsort(spans[:, 0], kind="stable")]
    reached = np.maximum.accumulate(spans[:, 1])
    new = np.flatnonzero(np.concatenate([[True], spans[1:, 0] > reached[:-1]])[:len(spans)])
    return np.stack([spans[new, 0], reached[np.append(new[1:], len(spans)) - 1]], axis=1) if len(spans) else spans


class Silences(StatefulProcessor):
    """A reading keeps its sensor heard from its arrival until some time after its event.

    However many readings of a sensor a batch holds, only the spans in which it was heard
    are kept, in microseconds; between two of them it was silent.  The state says until
    when the sensor is heard, and whether the alert for the silence after that was raised.
    """

    def __init__(self, seconds: int):
        self.length = seconds * 1_000_000

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle, self.state = handle, handle.getValueState("heard", STATE)

    def alerts(self, key: tuple, found: list[tuple[int, int]]) -> Iterator[pd.DataFrame]:
        if found:
            last, silent = (pd.to_datetime(list(times), unit="us") for times in zip(*found))
            yield pd.DataFrame({"sensor_id": key[0], "last_event_time": last, "silent_from": silent})

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        spans, first = np.zeros((0, 2), np.int64), None
        for part in rows:
            arrived, happened = (part[c].to_numpy("datetime64[us]").astype(np.int64) for c in ("ingest_time", "event_time"))
            earliest = (arrived.min(), -happened[arrived == arrived.min()].max())
            first = min(first or earliest, earliest)
            heard = np.stack([arrived, happened + self.length], axis=1)
            spans = joined(np.concatenate([spans, heard[heard[:, 1] >= arrived]]))
        found, known = [], self.state.exists()
        until, silent = self.state.get() if known else (-first[1] + self.length, False)
        if not known and until < first[0]:
            # Its first reading arrived too late for the sensor to count as heard.
            found, silent = [(-first[1], int(first[0]))], True
        for begin, end in spans.tolist():
            if begin > until and not silent:
                found.append((until - self.length, until))
            if begin > until or end > until:
                until, silent = end, False
        self.state.update((int(until), silent))
        for timer in list(self.handle.listTimers()):
            self.handle.deleteTimer(timer)
        if not silent:
            self.handle.registerTimer(int(until) // 1000 + 1)
        yield from self.alerts(key, found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        until, silent = self.state.get()
        self.state.update((until, True))
        yield from self.alerts(key, [] if silent else [(until - self.length, until)])


def silences(readings: DataFrame, seconds: int = SILENCE_SECONDS) -> DataFrame:
    """A row for each time a sensor falls silent: when the clock, which is the arrival of
    readings, is more than ``seconds`` past the latest event time that arrived."""
    return (readings.select("sensor_id", "event_time", "ingest_time").withWatermark("ingest_time", "0 seconds")
            .groupBy("sensor_id").transformWithStateInPandas(Silences(seconds), ALERTS, "Append", "EventTime"))


def run_silence_alerts(spark: SparkSession, bronze_path: str, alerts_path: str, checkpoint_path: str, fmt: str = "parquet",
                       trigger: str | None = None, seconds: int = SILENCE_SECONDS,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append an alert for every silence of a sensor, without waiting for its next reading.
    Files must come in order of arrival, or all in one batch; a restart repeats no alert
    and misses none."""
    configure(spark)
    use_disk_state(spark)
    readings = table_stream(spark, bronze_path, fmt, max_files_per_trigger=max_files_per_trigger)
    return start_append(silences(readings, seconds), alerts_path, checkpoint_path, fmt, trigger)
