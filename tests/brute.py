"""Plain-Python versions of the record rules, used as brute-force checks.

They read the same rows as the Spark jobs (via pyarrow) and apply the rules one record
at a time with the standard json module, so the two implementations share no code.
"""

from __future__ import annotations

import datetime as dt
import json
import re

WIDE_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
ZONED_SHAPE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})")


def _reject_constant(name):
    raise ValueError(name)


def loads(text):
    """Strict JSON: no NaN/Infinity literals; None when invalid."""
    try:
        return json.loads(text, parse_constant=_reject_constant)
    except (ValueError, TypeError, RecursionError):
        return None


def is_blank(text):
    return text.strip() == "" and all(c.isspace() for c in text)


def parse_wide_time(value):
    if not isinstance(value, str) or not WIDE_SHAPE.fullmatch(value):
        return None
    try:
        return dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None


def parse_zoned_time(value):
    if not isinstance(value, str) or not ZONED_SHAPE.fullmatch(value):
        return None
    text = value[:-1] + "+00:00" if value.endswith("Z") else value
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def as_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_measure(value):
    if isinstance(value, bool):
        return None
    if isinstance(value, (int, float)):
        return float(value)
    if value == "NaN":
        return float("nan")
    return None


def records_of_line(line):
    """[(element, record_or_MALFORMED)] for one line; [] when it holds no record."""
    if is_blank(line):
        return []
    doc = loads(line)
    if isinstance(doc, list):
        return [(i + 1, e) for i, e in enumerate(doc)]
    return [(None, doc)]


def wide_outcome(record):
    if not isinstance(record, dict):
        return "malformed", None
    if record.get("sensor_id") is None:
        return "missing_sensor_id", None
    ts = parse_wide_time(record.get("event_time"))
    if ts is None:
        return "bad_event_time", None
    row = (as_text(record["sensor_id"]), as_measure(record.get("temperature")),
           as_measure(record.get("humidity")), ts)
    return "accepted", row


def consumed_lines(rows):
    """rows: dicts with path, modified, line_no, line -> the consumed file versions."""
    first = {}
    for r in rows:
        name = r["path"].rsplit("/", 1)[-1]
        if name.startswith(".") or name.startswith("_"):
            continue
        if r["path"] not in first or r["modified"] < first[r["path"]]:
            first[r["path"]] = r["modified"]
    return [r for r in rows if first.get(r["path"]) == r["modified"]]


def landing_records(rows):
    """Per record of consumed landing files: dict with path, line_no, element,
    line, record (parsed JSON or None), outcome, fields."""
    out = []
    for r in consumed_lines(rows):
        for element, rec in records_of_line(r["line"]):
            outcome, kept = wide_outcome(rec)
            et = rec.get("event_time") if isinstance(rec, dict) else None
            out.append({
                "path": r["path"], "modified": r["modified"], "line_no": r["line_no"], "element": element,
                "line": r["line"], "record": rec, "outcome": outcome, "kept": kept,
                "sensor_id": as_text(rec.get("sensor_id")) if isinstance(rec, dict) else None,
                "temperature": as_measure(rec.get("temperature")) if isinstance(rec, dict) else None,
                "humidity": as_measure(rec.get("humidity")) if isinstance(rec, dict) else None,
                "event_time": et if isinstance(et, str) else None,
            })
    return out


def topic_records(rows):
    """Per topic record: dict with envelope fields, outcome and kept row."""
    out = []
    for r in rows:
        value = r["value"]
        rec, outcome, kept = None, None, None
        if value is None or len(value) == 0:
            outcome = "empty_value"
        else:
            try:
                text = bytes(value).decode("utf-8")
            except UnicodeDecodeError:
                text = None
            rec = loads(text) if text is not None else None
            outcome, kept = wide_outcome(rec)
        et = rec.get("event_time") if isinstance(rec, dict) else None
        out.append({**r, "record": rec, "outcome": outcome, "kept": kept,
                    "sensor_id": as_text(rec.get("sensor_id")) if isinstance(rec, dict) else None,
                    "temperature": as_measure(rec.get("temperature")) if isinstance(rec, dict) else None,
                    "humidity": as_measure(rec.get("humidity")) if isinstance(rec, dict) else None,
                    "event_time": et if isinstance(et, str) else None})
    return out


def as_int(value):
    if isinstance(value, bool) or not isinstance(value, int):
        return None
    return value if -2**31 <= value < 2**31 else None


def as_number(value):
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        return None
    return float(value)


def narrow_records(rows):
    out = []
    for r in consumed_lines(rows):
        for element, rec in records_of_line(r["line"]):
            if not isinstance(rec, dict):
                outcome = "malformed"
            elif rec.get("device_id") is None:
                outcome = "missing_device_id"
            elif parse_zoned_time(rec.get("timestamp")) is None:
                outcome = "bad_timestamp"
            else:
                outcome = "accepted"
            kept = None
            if outcome == "accepted":
                kept = {"device_id": as_text(rec["device_id"]), "building": as_text(rec.get("building")),
                        "floor": as_int(rec.get("floor")), "type": as_text(rec.get("type")),
                        "value": as_number(rec.get("value")), "unit": as_text(rec.get("unit")),
                        "event_time": parse_zoned_time(rec["timestamp"])}
            out.append({"path": r["path"], "outcome": outcome, "kept": kept})
    return out
