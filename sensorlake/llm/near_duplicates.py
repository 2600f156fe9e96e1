"""Near-duplicate documents by Order MinHash.

Every run of ``SHINGLE`` words is labelled with how often it occurred before, so that
repeats count.  A sketch takes the few runs with the least hashes and keeps them in text
order; two texts share it with a chance that rises with their edit similarity.  Texts
that share any of ``SKETCHES`` sketches are compared by a banded alignment of words, and
linked from a similarity of ``SIMILARITY`` on.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.decontamination import words_of
from sensorlake.llm.groups import beside, connected, linked
from sensorlake.llm.tables import keep, read

SHINGLE = 5
SKETCHES = 12
SKETCH_RUNS = 3
SIMILARITY = 0.8
DIAGONAL_CELLS = 4_000_000
# So many edits are looked for in a narrow band first.
FEW_EDITS = 16
COLUMNS_AT_ONCE = 4096


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


SEEDS = mixed(np.arange(1, 1 + max(SKETCHES, SHINGLE, SKETCH_RUNS), dtype=np.uint64)) | np.uint64(1)


def word_hashes(words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, object), categorize=False) if words else np.zeros(0, np.uint64)


def labelled_runs(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash for every run of ``size`` words and the number of equal runs before it.  A
    shorter text is one run."""
    size = min(size, len(words))
    n = len(words) - size + 1
    runs = mixed(sum(words[i:i + n] * SEEDS[i] for i in range(size)))
    order = np.argsort(runs, kind="stable")
    ranked = runs[order]
    new = np.concatenate([[True], ranked[1:] != ranked[:-1]])
    place = np.arange(n)
    before = np.empty(n, np.uint64)
    before[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return mixed(runs + before)


def sketches(words: np.ndarray) -> np.ndarray:
    if not len(words):
        return np.zeros(0, np.int64)
    runs = labelled_runs(words)
    size = min(SKETCH_RUNS, len(runs))
    ranks = mixed(runs[None, :] ^ SEEDS[:SKETCHES, None])
    chosen = np.sort(np.argpartition(ranks, size - 1, axis=1)[:, :size], axis=1)
    return mixed((runs[chosen] * SEEDS[:size]).sum(axis=1, dtype=np.uint64) + SEEDS[:SKETCHES]).view(np.int64)


def edit_distance(a: np.ndarray, b: np.ndarray, most: int) -> int:
    """Edits of words that turn ``a`` into ``b``, or ``most + 1`` if there are more.

    The alignment looks only at a band around the diagonal, which is doubled until the
    result fits in.
    """
    n = min(len(a), len(b))
    same = a[:n] == b[:n]
    start = n if same.all() else int(same.argmin())
    a, b = a[start:], b[start:]
    n = min(len(a), len(b))
    same = a[len(a) - n:][::-1] == b[len(b) - n:][::-1]
    end = n if same.all() else int(same.argmin())
    a, b = a[:len(a) - end], b[:len(b) - end]
    if not len(a) or not len(b) or not most:
        return min(max(len(a), len(b)), most + 1)
    values, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    more = np.bincount(places[:len(a)], minlength=len(values)) - np.bincount(places[len(a):], minlength=len(values))
    # Words that one text has more often than the other need an edit each.
    least = int(max(more[more > 0].sum(), -more[more < 0].sum()))
    if least > most:
        return most + 1
    band = max(16, least)
    while True:
        band = min(band, most)
        align = _by_diagonals if (2 * band + 1) * len(a) <= DIAGONAL_CELLS else _by_rows
        found = align(a, b, band)
        if found <= band or band == most:
            return min(found, most + 1)
        band *= 2


def _by_diagonals(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """How far each diagonal of the band gets with 0, 1, 2 ... edits; a few steps for
    texts with few differences.  Takes memory for every cell of the band."""
    shift = np.arange(-band, band + 1)
    absent = np.full(band, a.max() + np.uint64(1))
    padded = np.concatenate([absent, b, absent, np.repeat(absent[:1], max(0, len(a) - len(b)))])
    differs = np.lib.stride_tricks.sliding_window_view(padded, len(a))[:2 * band + 1] != a
    stops = np.where(differs, np.arange(len(a), dtype=np.int32), np.int32(len(a)))
    stops = np.minimum.accumulate(stops[:, ::-1], axis=1)[:, ::-1]
    stops = np.pad(stops, ((0, 0), (0, 1)), constant_values=len(a))
    diagonals, last = np.arange(2 * band + 1), np.minimum(len(a), len(b) - shift)
    reached = np.full(2 * band + 3, -2 * len(a) - 2)
    reached[band + 1] = stops[band, 0]
    for edits in range(band + 1):
        if reached[len(b) - len(a) + band + 1] >= len(a):
            return edits
        furthest = np.maximum(np.maximum(reached[1:-1] + 1, reached[2:] + 1), reached[:-2])
        furthest = np.minimum(furthest, last)
        reached[1:-1] = np.where(furthest >= 0, stops[diagonals, np.maximum(furthest, 0)], furthest)
    return band + 1


def _by_rows(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The same for long texts, in memory for one row of the band."""
    far = len(a) + len(b)
    padded = np.concatenate([np.zeros(band, b.dtype), b, np.zeros(2 * band + 1, b.dtype)])
    steps = np.arange(2 * band + 1)
    columns = steps - band
    row = np.where((columns >= 0) & (columns <= len(b)), columns, far)
    for i, word in enumerate(a.tolist(), 1):
        columns += 1
        # Column j of the band stands for the first i + j - band words of b.
        replaced = row + (padded[i - 1:i + 2 * band] != word)
        row = np.minimum(replaced, np.append(row[1:], far) + 1)
        row[(columns < 0) | (columns > len(b))] = far
        if i <= band:
            row[band - i] = i
        row = np.minimum.accumulate(row - steps) + steps
    return int(row[len(b) - len(a) + band])


def within(a: Sequence, b: Sequence, most: int) -> bool:
    """Whether at most ``most`` edits of items turn ``a`` into ``b``.

    One column of the alignment is two whole numbers, whose bits say where it goes up and
    where down, so that a few operations take in an item.
    """
    start = len(os.path.commonprefix((a, b)))
    a, b = a[start:], b[start:]
    end = len(os.path.commonprefix((a[::-1], b[::-1])))
    a, b = sorted((a[:len(a) - end], b[:len(b) - end]), key=len)
    if len(b) <= most or len(b) - len(a) > most or not a:
        return len(b) <= most
    places: dict = {}
    for at, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << at
    last, every = 1 << len(a) - 1, (1 << len(a)) - 1
    up, down, edits = every, 0, len(a)
    for left, item in zip(range(len(b) - 1, -1, -1), b):
        equal = places.get(item, 0)
        level = equal | down
        across = ((equal & up) + up ^ up) | equal
        more, fewer = down | every & ~(across | up), up & across
        edits += bool(more & last) - bool(fewer & last)
        # Each item left can take back one edit.
        if edits - left > most:
            return False
        more = more << 1 | 1
        up, down = (fewer << 1 | ~(level | more)) & every, more & level
    return True


def are_similar(a: np.ndarray, b: np.ndarray, similarity: float = SIMILARITY) -> bool:
    """Whether two texts, given as hashes of their words, are near-duplicates."""
    most = int((1 - similarity) * max(len(a), len(b)) + 1e-9)
    few = min(most, FEW_EDITS)
    return edit_distance(a, b, few) <= few or few < most and within(a.tolist(), b.tolist(), most)


def signature(text: Column) -> Column:
    """A digest of the words and the sketches; null for a text without words."""

    def signed(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = words_of(text or "")
            rows.append((hashlib.blake2b(b" ".join(words), digest_size=16).digest() if words else None,
                         sketches(word_hashes(words))))
        return pd.DataFrame(rows, columns=["digest", "sketches"])

    return F.pandas_udf(signed, "digest binary, sketches array<long>")(text)


def common_runs(texts: list[np.ndarray], size: int) -> np.ndarray:
    """How many labelled runs of ``size`` words each two texts have in common."""
    runs = [labelled_runs(words, size) for words in texts]
    _, places, counts = np.unique(np.concatenate(runs), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(texts)), [len(r) for r in runs])
    shared = counts > 1
    column = (np.cumsum(shared) - 1)[places]
    row, column = row[shared[places]], column[shared[places]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, int(shared.sum()), COLUMNS_AT_ONCE):
        first, last = np.searchsorted(column, [start, start + COLUMNS_AT_ONCE])
        holds = np.zeros((len(texts), COLUMNS_AT_ONCE), np.float32)
        holds[row[first:last], column[first:last] - start] = 1
        common += holds @ holds.T
    return common


def can_be_similar(texts: list[np.ndarray], similarity: float = SIMILARITY) -> np.ndarray:
    """For each two texts, given as hashes of their words, False only if they need too many
    edits: an edit takes away one word and two pairs of words at most."""
    lengths = np.array([len(words) for words in texts])
    longer = np.maximum(lengths[:, None], lengths)
    most = np.floor((1 - similarity) * longer + 1e-9)
    possible = longer - np.minimum(lengths[:, None], lengths) <= most
    for size in (1, 2):
        possible &= common_runs(texts, size) >= longer - (size - 1) - size * most
    return possible


def _possible_pairs(similarity: float) -> Callable[[DataFrame], DataFrame]:
    """The pairs of unconnected nodes in one place whose texts can be similar."""

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        node, group, block = (rows[c].to_numpy() for c in ("node", "group", "block"))
        new = (node[:, None] < node) & (group[:, None] != group)
        if rows["i"].iloc[0] != rows["j"].iloc[0]:
            new &= block[:, None] != block
        if new.any():
            new &= can_be_similar([np.asarray(words, np.int64).view(np.uint64) for words in rows["traits"]], similarity)
        a, b = np.nonzero(new)
        return pd.DataFrame({"a": node[a], "b": node[b]})

    def found(placed: DataFrame) -> DataFrame:
        node = placed.schema["node"].dataType.simpleString()
        return placed.groupBy("key", "i", "j").applyInPandas(pairs, f"a {node}, b {node}")

    return found


def hashed(text: Column) -> Column:
    """The hashes of a text's words."""

    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([word_hashes(words_of(text or "")).view(np.int64) for text in texts])

    return F.pandas_udf(hashes, "array<long>")(text)


def _similar(texts: DataFrame, similarity: float) -> Callable[[DataFrame], DataFrame]:
    """Keeps the pairs whose texts are similar."""

    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        # A text stands in many pairs of a batch.
        hashes = {text: word_hashes(words_of(text)) for text in {*a, *b}}
        return pd.Series([are_similar(hashes[x], hashes[y], similarity) for x, y in zip(a, b)])

    return lambda pairs: beside(pairs, texts).where(F.pandas_udf(compared, "boolean")("one.text", "other.text"))


def classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class_id) for every document with an id; the class is its least id.

    Texts with the same words are grouped first and compared as one.  A document without
    any words is a class of its own.  Rows that share an id count as one document.
    """
    documents = documents.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = keep(documents.select("doc_id", signature(F.col("text")).alias("s")).select("doc_id", "s.*"), "signatures")
    texts = signed.where(F.col("digest").isNotNull()).groupBy("digest").agg(
        F.min("doc_id").alias("node"), F.first("sketches").alias("sketches"))
    nodes = keep(texts, "nodes")
    texts = documents.withColumnRenamed("doc_id", "node")
    links = linked(nodes.select("node", "sketches"), SKETCHES, _similar(texts, similarity),
                   lambda some: texts.join(some, "node", "left_semi").select("node", hashed(F.col("text")).alias("traits")),
                   _possible_pairs(similarity))
    grouped = nodes.select("digest", "node").join(connected(links), "node", "left").select(
        "digest", F.coalesce("group", "node").alias("class_id"))
    return signed.select("doc_id", "digest").join(grouped, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def drop_near_duplicates(documents: DataFrame) -> DataFrame:
    """The documents with all their columns, one of each class; documents without an id
    stay."""
    surplus = classes(documents).where("doc_id != class_id").select(F.col("doc_id").alias("surplus")).distinct()
    return documents.join(surplus, documents["doc_id"] == surplus["surplus"], "left_anti")


def classify_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return classes(read(spark, root, "documents"))
