"""Texts rearranged so that a model learns to fill in their middle.

A text is cut in three at two units, a unit being a run of letters or any other single
character.  The middle comes last, after the prefix and suffix in either order, each part
behind its mark.

Texts are stored as independent zstandard frames that know how many units and characters
come before them.  A cut opens only the frame that holds it; all others move as they are,
and a rearranged text is again a list of frames.  So a corpus is stored once and cut anew
for every epoch, and digests read one frame at a time.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType
from zstandard import ZstdCompressor, ZstdDecompressor

from sensorlake.llm.tables import read

FRAME_BYTES = 1 << 16
# ``inside``: the frame begins within a run of letters that the one before it began.
FRAME = "struct<units: long, chars: long, inside: boolean, data: binary>"
STORED = f"struct<units: long, chars: long, frames: array<{FRAME}>>"
REARRANGED = "struct<prefix_chars: long, middle_chars: long, output: array<binary>>"
# The head of a frame that holds three bytes as they are.
THREE_BYTES = bytes.fromhex("28b52ffd2003190000")
PREFIX, SUFFIX, MIDDLE = (THREE_BYTES + mark for mark in (b"<P>", b"<S>", b"<M>"))
LETTER = np.array([chr(c).isalpha() for c in range(128)] + [False] * 128)

Frame = dict


def begins(data: bytes, inside: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where characters and where units begin."""
    codes = np.frombuffer(data, np.uint8)
    characters, letters = codes & 0xC0 != 0x80, LETTER[codes]
    return characters, characters & ~(letters & np.concatenate([[inside], letters[:-1]]))


def store(text: str) -> dict:
    """STORED for one text."""
    compress, data = ZstdCompressor().compress, text.encode()
    frames, units, chars, start, inside = [], 0, 0, 0, False
    while start < len(data):
        end = min(start + FRAME_BYTES, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        part = data[start:end]
        frames.append({"units": units, "chars": chars, "inside": inside, "data": compress(part)})
        characters, new = begins(part, inside)
        units, chars, start, inside = units + int(new.sum()), chars + int(characters.sum()), end, bool(LETTER[part[-1]])
    return {"units": units, "chars": chars, "frames": frames}


def cut(frames: list[Frame], unit: int) -> tuple[list[Frame], list[Frame]]:
    """The frames before a unit, which must be one of theirs, and those from it on."""
    at = bisect_right(frames, unit, key=lambda frame: frame["units"]) - 1
    frame, compress = frames[at], ZstdCompressor().compress
    data = ZstdDecompressor().decompress(frame["data"])
    characters, new = begins(data, frame["inside"])
    byte = int(np.flatnonzero(new)[unit - frame["units"]])
    if not byte:
        return frames[:at], frames[at:]
    rest = {"units": unit, "chars": frame["chars"] + int(characters[:byte].sum()), "inside": False, "data": compress(data[byte:])}
    return [*frames[:at], frame | {"data": compress(data[:byte])}], [rest, *frames[at + 1:]]


def rearrange(stored: dict, first: int, second: int, form: str) -> dict:
    """REARRANGED for one text, with the middle between the units ``first`` and ``second``."""
    frames, units, chars = stored["frames"], stored["units"], stored["chars"]
    if form == "plain":
        return {"prefix_chars": None, "middle_chars": None, "output": [frame["data"] for frame in frames]}
    prefix, rest = cut(frames, first) if first < units else (frames, [])
    middle, suffix = cut(rest, second) if second < units else (rest, [])
    begin, end = (part[0]["chars"] if part else chars for part in (rest, suffix))
    prefix, middle, suffix = ([frame["data"] for frame in part] for part in (prefix, middle, suffix))
    before = [PREFIX, *prefix, SUFFIX, *suffix] if form == "psm" else [SUFFIX, *suffix, PREFIX, *prefix]
    return {"prefix_chars": begin, "middle_chars": end - begin, "output": [*before, MIDDLE, *middle]}


def column(function, kind: str, *columns: Column) -> Column:
    """Applies a Python function to each row of a batch."""
    arrow = to_arrow_type(DataType.fromDDL(kind))

    def apply(*arrays: pa.Array) -> pa.Array:
        # One row at a time is in Python's own form.
        return pa.array((function(*(value.as_py() for value in row)) for row in zip(*arrays)), arrow)

    return F.arrow_udf(apply, kind)(*columns)


def stored(documents: DataFrame) -> DataFrame:
    """The documents with ``stored`` frames in place of ``text``; null counts as empty.
    ``marked`` tells whether a text holds any of the marks."""
    return documents.withColumns({
        "stored": column(lambda text: store(text or ""), STORED, F.col("text")),
        "marked": F.coalesce(F.col("text").rlike("<[PSM]>"), F.lit(False))}).drop("text")


def rearranged(documents: DataFrame, epoch: int = 1, plain: int = 10, suffix_first: int = 20) -> DataFrame:
    """Stored documents with their ``form`` and REARRANGED.

    Both cuts and the form are drawn by a hash of the epoch and doc_id.  ``plain`` percent
    of the texts stay as they are, as do empty and marked ones; of the others,
    ``suffix_first`` percent have the suffix first (spm), the rest the prefix (psm).
    """
    digest = F.sha2(F.concat(F.lit(f"{epoch}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    places = [h % (F.col("stored.units") + 1) for h in drawn[:2]]
    form = F.when(F.col("marked") | (F.col("stored.units") == 0) | (drawn[2] % 100 >= 100 - plain), "plain").when(
        drawn[3] % 100 < suffix_first, "spm").otherwise("psm")
    documents = documents.withColumn("form", form)
    return documents.withColumn("rearranged", column(
        rearrange, REARRANGED, F.col("stored"), F.least(*places), F.greatest(*places), F.col("form")))


def restored(output: Column, form: Column) -> Column:
    """The frames of the original text, from those of the rearranged one."""
    p, s, m = (F.array_position(output, F.lit(mark)) for mark in (PREFIX, SUFFIX, MIDDLE))

    def between(mark: Column, end: Column) -> Column:
        return F.slice(output, mark + 1, end - mark - 1)

    middle = between(m, F.size(output) + 1)
    return F.when(form == "plain", output).when(form == "psm", F.concat(between(p, s), middle, between(s, m))).otherwise(
        F.concat(between(p, m), middle, between(s, p)))


def text_of(frames: Column) -> Column:
    """The text in a list of frames."""
    return column(lambda parts: b"".join(map(ZstdDecompressor().decompress, parts)).decode(), "string", frames)


def digest_of(frames: Column) -> Column:
    """The SHA-256 of that text, which is never in memory as a whole."""

    def digest(parts: list[bytes]) -> str:
        found = hashlib.sha256()
        for part in parts:
            found.update(ZstdDecompressor().decompress(part))
        return found.hexdigest()

    return column(digest, "string", frames)


def rearrange_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's form and cuts, and digests of the rearranged and the restored text."""
    documents = rearranged(stored(read(spark, root, "documents").select("doc_id", "text")))
    output = F.col("rearranged.output")
    return documents.select(
        "doc_id", F.col("stored.units").alias("n"), "form", "rearranged.prefix_chars", "rearranged.middle_chars",
        digest_of(output).alias("output_sha256"), digest_of(restored(output, F.col("form"))).alias("restored_sha256"))
