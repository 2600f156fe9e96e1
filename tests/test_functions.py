"""Column functions: strict time parsing and typed JSON fields."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from sensorlake.session import configure
from sensorlake.functions import json as J
from sensorlake.functions.text import is_blank, is_hidden_name, normalize_id
from sensorlake.functions.time import parse_event_time, parse_zoned_time, seconds_between

WIDE_TIMES = [
    ("2024-03-01 10:00:00", dt.datetime(2024, 3, 1, 10)),
    ("nope", None), ("", None), ("2024-03-01", None),
    ("2024-03-01T10:00:00Z", None), ("2024-03-01 10:00:00.123", None),
    ("2024-02-30 10:00:00", None), ("2024-03-01 24:00:00", None),
    ("2024-3-1 10:00:00", None), (" 2024-03-01 10:00:00", None), ("2024-03-01 10:00:00 ", None),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
]
ZONED_TIMES = [
    ("2025-03-01T10:00:00Z", dt.datetime(2025, 3, 1, 10)),
    ("2025-03-01T10:00:00+01:00", dt.datetime(2025, 3, 1, 9)),
    ("2025-03-01T23:30:00-02:00", dt.datetime(2025, 3, 2, 1, 30)),
    ("2025-03-01T10:00:00", None), ("2025-03-01 10:00:00Z", None), ("2025-03-01T10:00:00.5Z", None),
    ("2025-13-01T00:00:00Z", None), ("", None), ("2025-03-01T10:00:00+0100", None),
]


@pytest.mark.parametrize("text,expected", WIDE_TIMES)
def test_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("v")).first()["v"]
    assert got == expected


@pytest.mark.parametrize("text,expected", ZONED_TIMES)
def test_zoned_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_zoned_time(F.col("t")).alias("v")).first()["v"]
    assert got == expected


# Made-up JSON values for the field rules.
FIELDS = [
    ('{"v": "S-1"}', "S-1", None, None), ('{"v": 7}', "7", 7.0, 7), ('{"v": 20.5}', "20.5", 20.5, None),
    ('{"v": "NaN"}', "NaN", "nan", None), ('{"v": "21.5"}', "21.5", None, None), ('{"v": "hot"}', "hot", None, None),
    ('{"v": true}', "true", None, None), ('{"v": null}', None, None, None), ('{"w": 1}', None, None, None),
    ('{"v": ""}', "", None, None), ('{"v": 1e3}', "1000.0", 1000.0, None), ('{"v": 3000000000}', "3000000000",
                                                                              3e9, None),
]


@pytest.mark.parametrize("text,text_value,measure,integer", FIELDS)
def test_field_rules(spark, text, text_value, measure, integer):
    doc = F.try_parse_json(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(
        J.as_text(J.field(doc, "v")).alias("text"), J.as_measure(J.field(doc, "v")).alias("measure"),
        J.as_int(J.field(doc, "v")).alias("integer")).first()
    assert row["text"] == text_value
    if measure == "nan":
        assert math.isnan(row["measure"])
    else:
        assert row["measure"] == measure
    assert row["integer"] == integer


def test_object_and_blank_checks(spark):
    rows = [("{}",), ("[1]",), ('"s"',), ("null",), ("nope",)]
    got = [r["o"] for r in spark.createDataFrame(rows, "t string")
           .select(F.coalesce(J.is_object(F.try_parse_json("t")), F.lit(False)).alias("o")).collect()]
    assert got == [True, False, False, False, False]
    blanks = spark.createDataFrame([("",), (" \t",), (" ",), ("x",)], "t string").select(is_blank(F.col("t")))
    assert [r[0] for r in blanks.collect()] == [True, True, True, False]


def test_text_helpers(spark):
    df = spark.createDataFrame([("landing/.x.tmp", " s-1\t"), ("landing/_y", "S-1"), ("a/b.json", "")],
                               "p string, s string")
    got = df.select(is_hidden_name(F.col("p")).alias("h"), normalize_id(F.col("s")).alias("n")).collect()
    assert [(r["h"], r["n"]) for r in got] == [(True, "S-1"), (True, "S-1"), (False, "")]


def test_seconds_between_rounds_down(spark):
    row = spark.createDataFrame([(dt.datetime(2025, 3, 1, 10, 0, 0, 900000), dt.datetime(2025, 3, 1, 10, 0, 1))],
                                "a timestamp, b timestamp").select(
        seconds_between(F.col("a"), F.col("b")).alias("neg"), seconds_between(F.col("b"), F.col("a")).alias("pos"))
    assert (row.first()["neg"], row.first()["pos"]) == (-1, 0)


def test_parse_rejects_trailing_text(spark):
    rows = [('{"a": 1} x',), ('{"a": 1}\t',), ('[1] x',), ('[1] ',), ('{"a": 1} {"b": 2}',), ('12',), ('{"a": 1}}',),
            ('1, 2',), ('',), (' ',)]
    got = [r[0] for r in spark.createDataFrame(rows, "t string").select(J.parse(F.col("t")).isNotNull()).collect()]
    assert got == [False, True, False, True, False, True, False, False, False, False]


def test_repeated_names_and_long_integers(spark):
    configure(spark)
    rows = [('{"id": 1, "id": "last"}',), ('{"id": 12345678901234567890}',), ('{"id": 12345678901234567891}',), ('{"id": 7.5}',)]
    got = spark.createDataFrame(rows, "t string").select(J.as_text(J.field(J.parse(F.col("t")), "id"))).collect()
    assert [r[0] for r in got] == ["last", "12345678901234567890", "12345678901234567891", "7.5"]
