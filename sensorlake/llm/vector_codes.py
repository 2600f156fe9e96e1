"""Vectors compressed to short codes.

Each vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in a codebook of its own.  The codebooks are fitted to all vectors in a
fixed number of rounds; whole numbers make the result the same however the vectors are
spread over tasks.

The nearest entry is found by bitmasks.  In every dimension the entries' coordinates are
sorted, with masks of the entries up to each place.  A radius around a vector selects a
range in every dimension, and the entries in all ranges are left after an AND of the masks.
The distance to any entry will do as radius, as a nearer one can't lie outside.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import keep, read

PARTS = 8
ENTRIES = 16
ROUNDS = 6
STEPS_PER_UNIT = 4096
# Components further from zero count as this many steps; squares of more would not fit.
MOST_STEPS = 1 << 26
CODED = "struct<code: string, error: long>"
SUMS = "part long, entry long, position long, total long, n long"


class Codebook:
    """The entries for one part of the vectors; at most 64, one bit each."""

    def __init__(self, entries: np.ndarray):
        if len(entries) > 64:
            raise ValueError("a codebook holds at most 64 entries")
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.order, self.sorted = order.T, np.take_along_axis(entries, order, axis=0).T
        bits = np.left_shift(np.uint64(1), self.order.astype(np.uint64))
        self.up_to = np.concatenate([np.zeros((len(bits), 1), np.uint64), np.bitwise_or.accumulate(bits, axis=1)], axis=1)
        self.widest = int(np.argmax(np.ptp(entries, axis=0)))

    def distance(self, vectors: np.ndarray, entry: np.ndarray | int) -> np.ndarray:
        return np.square(vectors - self.entries[entry]).sum(axis=1)

    def candidates(self, vectors: np.ndarray) -> np.ndarray:
        """Masks of the entries that may be the nearest; the nearest is always among them."""
        place = np.searchsorted(self.sorted[self.widest], vectors[:, self.widest])
        some = self.order[self.widest][np.minimum(place, len(self.entries) - 1)]
        radius = np.sqrt(self.distance(vectors, some)).astype(np.int64) + 1
        masks = np.full(len(vectors), ~np.uint64(0))
        for x, coordinates, up_to in zip(vectors.T, self.sorted, self.up_to):
            masks &= up_to[np.searchsorted(coordinates, x + radius, "right")] ^ up_to[np.searchsorted(coordinates, x - radius)]
        return masks

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each vector, the first of equals, and its squared distance."""
        masks = self.candidates(vectors)
        found, least = np.zeros(len(vectors), np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
        for entry in range(len(self.entries)):
            rows = np.flatnonzero(masks >> np.uint64(entry) & np.uint64(1))
            distance = self.distance(vectors[rows], entry)
            nearer = distance < least[rows]
            found[rows[nearer]], least[rows[nearer]] = entry, distance[nearer]
        return found, least


def in_steps(vectors: pa.Array, parts: int) -> np.ndarray:
    """Whole numbers by part, vector and position in the part."""
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * STEPS_PER_UNIT)
    whole = np.clip(steps, -MOST_STEPS, MOST_STEPS).astype(np.int64)
    return whole.reshape(len(vectors), parts, -1).transpose(1, 0, 2)


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """Without vectors that are null or hold a null, NaN or infinite component."""
    return vectors.where(F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))


def fit(vectors: DataFrame, id_column: str, column: str, parts: int = PARTS, entries: int = ENTRIES,
        rounds: int = ROUNDS) -> list[Codebook]:
    """Codebooks for usable vectors of one length, which must be a multiple of ``parts``.

    They start with the vectors of the least ids.  Every round replaces each entry by the
    mean of the parts nearest to it; entries without any stay.  Only sums for each entry
    reach the driver.
    """
    first = vectors.orderBy(F.col(id_column).asc_nulls_last(), column).select(column).limit(entries).toArrow()[column]
    if not len(first):
        return []
    books = [Codebook(part) for part in in_steps(first.combine_chunks(), parts)]
    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], books: list[Codebook] = books) -> Iterator[pa.RecordBatch]:
            shape = (len(books), *books[0].entries.shape)
            totals, counts = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
            for batch in batches:
                for part, (book, rows) in enumerate(zip(books, in_steps(batch.column(0), parts))):
                    nearest, _ = book.nearest(rows)
                    np.add.at(totals[part], nearest, rows)
                    counts[part] += np.bincount(nearest, minlength=shape[1])[:, None]
            places = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays([*map(pa.array, places), pa.array(totals[places]), pa.array(counts[places])],
                                             ["part", "entry", "position", "total", "n"])

        found = vectors.select(column).mapInArrow(sums, SUMS).groupBy("part", "entry", "position").agg(
            F.sum("total").alias("total"), F.sum("n").alias("n")).collect()
        means = [book.entries.copy() for book in books]
        for row in found:
            means[row.part][row.entry, row.position] = row.total // row.n
        books = [Codebook(mean) for mean in means]
    return books


def coded(vectors: Column, books: list[Codebook]) -> Column:
    """CODED of usable vectors: two hex digits for each part, and the squared distance to
    what the code stands for."""

    def code(rows: pa.Array) -> pa.Array:
        found = [book.nearest(part) for book, part in zip(books, in_steps(rows, len(books)))]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([row.tobytes().hex() for row in codes], pa.string()), pa.array(sum(error for _, error in found))],
            ["code", "error"])

    return F.arrow_udf(code, CODED)(vectors)


def digest_of(books: list[Codebook]) -> str:
    return hashlib.sha256(",".join(str(x) for book in books for x in book.entries.ravel().tolist()).encode()).hexdigest()


def compress_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The code and error of every usable embedding, with the error of its whole label."""
    vectors = usable(read(spark, root, "embeddings"), "embedding")
    books = fit(vectors, "vec_id", "embedding")
    codes = keep(vectors.select("vec_id", "label", coded(F.col("embedding"), books).alias("coded")).select(
        "vec_id", "label", "coded.*"), "codes")
    labels = keep(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "labels")
    return codes.join(labels, codes["label"].eqNullSafe(labels["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(digest_of(books)).alias("codebooks_sha256"))
