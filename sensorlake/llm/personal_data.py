"""Personal data in text: patterns propose spans, checks confirm them, context weighs them.

Every kind has a pattern, a check on the digits (parts of an address, Luhn, mod 97, a
number of digits) and words that make it likelier when they stand shortly before the
span.  Kinds that are unmistakable once checked are always kept.  The others need such
a word to reach ``KEEP_FROM``.

All patterns run in time proportional to the text, also on very long runs of letters
or digits.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import read

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
KEEP_FROM = 0.5
CONTEXT_CHARS = 40
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Finds each domain first and then walks back over the part before the @."""
    free = 0
    for domain in DOMAIN.finditer(text):
        at = domain.start()
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        free = at + 1
        if start < at:
            free = domain.end()
            yield start, free


def matches(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


def digits(span: str) -> str:
    return re.sub("[^0-9]", "", span)


def is_address(span: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in span.split("."))


def passes_luhn(span: str) -> bool:
    number = digits(span)
    if not 12 <= len(number) <= 19:
        return False
    return (sum(map(int, number[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in number[-2::-2])) % 10 == 0


def is_account(span: str) -> bool:
    """An international account number: 15 to 34 characters whose number leaves 1 in mod 97."""
    account = span.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


class Kind(NamedTuple):
    name: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    check: Callable[[str], bool]
    score: float
    context: str


KINDS = [
    Kind("email", emails, lambda span: True, 0.8, "mail|contact|write"),
    Kind("ip", matches(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), is_address, 0.6, r"\bip\b|address|host|server"),
    Kind("card", matches(r"[0-9]++(?:[ -][0-9]++)*+"), passes_luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", matches(r"\+[0-9][ ().0-9-]+[0-9]"), lambda span: 9 <= len(digits(span)) <= 15, 0.7,
         "phone|call|tel|mobile"),
    Kind("iban", matches(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"),
         is_account, 0.8, "iban|account|konto|compte|cuenta"),
    Kind("ssn", matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
         lambda span: span[:3] not in ("000", "666") and span[0] != "9", 0.3, "ssn|social security"),
]
BASE_KINDS = ["email", "ip", "card", "phone"]


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) by start, then in the order of KINDS."""
    found = []
    for order, kind in enumerate(KINDS):
        for start, end in kind.find(text):
            if kind.check(text[start:end]):
                near = re.search(kind.context, text[max(0, start - CONTEXT_CHARS):start], re.IGNORECASE)
                score = min(1.0, kind.score + (0.3 if near else 0))
                if score >= KEEP_FROM:
                    found.append((start, order, end, score))
    return [(KINDS[order].name, start, end, score) for start, order, end, score in sorted(found)]


def personal_data(text: Column) -> Column:
    """All spans of whole texts, counted in characters; null and empty texts have none."""

    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([find_spans(text or "") for text in texts])

    return F.pandas_udf(found, SPANS)(text)


def number_of(kind: str) -> Column:
    return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the
    spans of the four common kinds."""
    found = read(spark, root, "documents").select("doc_id", personal_data(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(BASE_KINDS))
    return found.select(
        "doc_id", *[number_of(kind).alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))
