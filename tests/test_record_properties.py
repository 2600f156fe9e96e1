"""Generated lines: the Spark record rules must agree with the Python brute force."""

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake import schemas
from sensorlake.operators import records as R
from tests import brute

# Made-up field values mixing valid and faulty readings.
# Fractional numbers carry one decimal, as readings do: the text of a number written
# in exponent form is not pinned down by the rules (Spark and Python spell it apart).
scalars = st.one_of(st.none(), st.booleans(), st.integers(-10**6, 10**6),
                    st.floats(-10_000, 10_000).map(lambda x: round(x, 1)),
                    st.sampled_from(["NaN", "hot", "21.5", "", "S-1", " S-2", "2025-03-01 10:00:00",
                                     "2025-02-30 10:00:00", "2025-3-1 10:00:00", "2025-03-01T10:00:00Z"]))
records = st.fixed_dictionaries({}, optional={
    "sensor_id": scalars, "temperature": scalars, "humidity": scalars, "event_time": scalars,
    "Sensor_ID": scalars, "fw": scalars})


def _render(draw_value):
    kind, value = draw_value
    if kind == "object":
        return json.dumps(value)
    if kind == "array":
        return json.dumps(value)
    if kind == "truncated":
        text = json.dumps(value)
        return text[: max(1, len(text) // 2)]
    if kind == "trailing":
        return json.dumps(value) + " x"
    return value


lines = st.one_of(
    st.tuples(st.just("object"), records),
    st.tuples(st.just("array"), st.lists(st.one_of(records, scalars), max_size=3)),
    st.tuples(st.just("truncated"), records),
    st.tuples(st.just("trailing"), records),
    st.tuples(st.just("raw"), st.sampled_from(["", "  ", "\t", "null", "{", "not json", "[]", "12", '"s"'])),
).map(_render)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


@settings(max_examples=40, deadline=None, derandomize=True, database=None,
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=40))
def test_generated_lines_match_brute_force(spark, texts):
    t = dt.datetime(2025, 3, 1)
    df = spark.createDataFrame([("landing/f.json", t, i + 1, x) for i, x in enumerate(texts)], schemas.LANDING_LINES)
    got = sorted((r["line_no"], r["element"] or 0, r["outcome"], r["sensor_id"], _norm(r["temperature"]),
                  _norm(r["humidity"]), r["event_time"])
                 for r in R.landing_records(df).where("is_record").collect())
    expected = []
    for i, text in enumerate(texts):
        for element, rec in brute.records_of_line(text):
            outcome, _ = brute.wide_outcome(rec)
            obj = rec if isinstance(rec, dict) else {}
            et = obj.get("event_time")
            expected.append((i + 1, element or 0, outcome, brute.as_text(obj.get("sensor_id")),
                             _norm(brute.as_measure(obj.get("temperature"))),
                             _norm(brute.as_measure(obj.get("humidity"))), et if isinstance(et, str) else None))
    assert got == sorted(expected)
