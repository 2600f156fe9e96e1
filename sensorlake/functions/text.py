"""Byte and text helpers for message envelopes and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_bytes(value: Column) -> Column:
    """Message bytes read as UTF-8 text; NULL stays NULL.  Invalid byte sequences are
    passed through as they are, so the text of such bytes is not meaningful."""
    return value.cast("string")


def utf8_text(value: Column) -> Column:
    """Message bytes as text, or NULL when they are not valid UTF-8."""
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def is_blank(text: Column) -> Column:
    """True for empty text or text of white space only (Unicode white space)."""
    return text.rlike(r"(?U)^\s*$")


def normalize_id(text: Column) -> Column:
    """Identifier with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""))


def base_name(path: Column) -> Column:
    """Last component of a slash-separated path."""
    return F.substring_index(path, "/", -1)


def is_hidden_name(path: Column) -> Column:
    """True when a file's base name marks it as hidden or in flight ('.' or '_')."""
    name = base_name(path)
    return name.startswith(".") | name.startswith("_")
