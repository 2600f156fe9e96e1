"""Delta Lake and Kafka paths; skipped, visibly, where the connectors are missing."""

import datetime as dt

import pytest

from sensorlake import schemas


def _has_format(spark, fmt, probe):
    try:
        probe()
        return True
    except Exception as error:
        if "DATA_SOURCE_NOT_FOUND" in str(error) or "Failed to find data source" in str(error):
            return False
        raise


def test_kafka_source_options(spark):
    from sensorlake.sources.topic import topic_stream

    def probe():
        topic_stream(spark, "localhost:9", fmt="kafka")
    if not _has_format(spark, "kafka", probe):
        pytest.skip("Kafka connector not installed")
    stream = topic_stream(spark, "localhost:9", fmt="kafka")
    assert stream.isStreaming and [f.name for f in stream.schema.fields][:2] == ["key", "value"]
    assert schemas.ENVELOPE.fieldNames()[:2] == ["key", "value"]
