"""Typed access to JSON text through Spark's VARIANT type.

``try_parse_json`` parses a whole JSON document once into a VARIANT, keeping the JSON
type of every value.  That lets the field rules tell a JSON string from a number, a
boolean or ``null`` (a plain ``from_json`` into a string column cannot), while staying
a JVM-side expression.  Text that is not JSON parses to NULL.  Of a repeated field name
the last value counts (``spark.sql.variant.allowDuplicateKeys``, set with the session).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON types are told apart by the first three letters of ``schema_of_variant``:
# OBJ(ECT), ARR(AY), STR(ING), BOO(LEAN), VOI(D) for JSON null, and the numeric
# types below.  A prefix test is much cheaper than a regular expression per value.
NUMBER_KINDS = ["BIG", "INT", "SMA", "TIN", "DEC", "DOU", "FLO"]
INTEGER_KINDS = ["BIG", "INT", "SMA", "TIN"]
# Numbers with a fraction or exponent; their text is the double's (0.0 stays "0.0").
# Integers beyond 64 bits are decimals too, and keep all their digits as text.
FRACTION_KINDS = ["DEC", "DOU", "FLO"]
OBJECT = "OBJ"
ARRAY = "ARR"
STRING = "STR"
NULL = "VOI"


# Closes the array that a document is parsed in.
END = "~end of document~"


def parse(text: Column) -> Column:
    """JSON text -> VARIANT; NULL when the text is not one JSON document.

    The parser stops after the first complete value and ignores what follows.  The text
    is therefore parsed as the first element of an array with a known second one: any
    further text (``{"a": 1} {"b": 2}``, ``{"a": 1}}``) breaks or shifts that array."""
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END}"]')))
    return F.when(F.try_variant_get(pair, "$[1]", "string") == END, F.try_variant_get(pair, "$[0]", "variant"))


def kind(value: Column) -> Column:
    """JSON type of a VARIANT as a three-letter code (see ``OBJECT``, ``ARRAY``,
    ``STRING``, ``NULL`` and ``NUMBER_KINDS``); NULL for a missing value."""
    return F.substring(F.schema_of_variant(value), 1, 3)


def field(obj: Column, name: str) -> Column:
    """The value of top-level field ``name`` (exact, case-sensitive), as a VARIANT;
    NULL when the field is absent or ``obj`` is not an object."""
    return F.try_variant_get(obj, f"$.{name}", "variant")


def elements(value: Column) -> Column:
    """Elements of a JSON array as ARRAY<VARIANT>; NULL for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def object_keys(obj: Column) -> Column:
    """Top-level field names of a JSON object; NULL for any other value."""
    return F.map_keys(F.try_variant_get(obj, "$", "map<string,variant>"))


def is_object(value: Column) -> Column:
    """True when a VARIANT holds a JSON object (a cheap header check: the cast to an
    empty struct reads no fields)."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def as_text(value: Column, k: Column | None = None) -> Column:
    """A string field as sent; any other non-null value as its JSON text (so the
    number 7 gives "7"), as Spark's JSON reader does for a string column.
    ``k`` is the value's :func:`kind`, when already computed."""
    k = kind(value) if k is None else k
    return (F.when(k == STRING, F.variant_get(value, "$", "string"))
            .when(k == NULL, F.lit(None).cast("string"))
            .when((k == "DEC") & F.to_json(value).rlike("^-?[0-9]{19,}$"), F.to_json(value))
            .when(k.isin(FRACTION_KINDS), F.try_variant_get(value, "$", "double").cast("string"))
            .otherwise(F.to_json(value)))


def as_string(value: Column, k: Column | None = None) -> Column:
    """The value when it is a JSON string, else NULL."""
    k = kind(value) if k is None else k
    return F.when(k == STRING, F.variant_get(value, "$", "string"))


def as_measure(value: Column, k: Column | None = None) -> Column:
    """A JSON number as a double, or NaN for the string "NaN"; anything else NULL."""
    k = kind(value) if k is None else k
    return (F.when(k.isin(NUMBER_KINDS), F.try_variant_get(value, "$", "double"))
            .when((k == STRING) & (F.variant_get(value, "$", "string") == "NaN"),
                  F.lit(float("nan"))))


def as_number(value: Column, k: Column | None = None) -> Column:
    """A JSON number as a double; anything else NULL."""
    k = kind(value) if k is None else k
    return F.when(k.isin(NUMBER_KINDS), F.try_variant_get(value, "$", "double"))


def as_int(value: Column, k: Column | None = None) -> Column:
    """A JSON integer that fits an INT; anything else (text, fractions) NULL."""
    k = kind(value) if k is None else k
    return F.when(k.isin(INTEGER_KINDS), F.try_variant_get(value, "$", "int"))
