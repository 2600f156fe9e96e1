"""Toxicity scores from compression distance.

Two zstandard dictionaries are learned from labelled text.  The ordinary one holds
what is frequent in ordinary text; the toxic one holds the same and, besides, the
character runs that labelled toxic text uses far more often.  A text is cut into
windows, each window is compressed with both, and the bytes that the toxic dictionary
saves are the evidence.  A logistic curve fitted on labelled texts, which the
dictionaries have not seen, turns the savings into a score between 0 and 1.

zstandard pays a fixed price for every match, which hides words of four or five
letters.  Texts are therefore recoded before compression: each character run of
``GRAM`` bytes becomes one four-byte code, so a short word is a long match, and text
that neither dictionary knows compresses equally badly with both.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import read

GRAM = 5
WINDOW_BYTES = 256
TOXIC_FROM = 0.3
# Labelled documents read for fitting, of each class; the fit runs in one process.
TOXIC_DOCUMENTS = 1000
ORDINARY_DOCUMENTS = 2000


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def _codes(text: bytes) -> bytes:
    """One four-byte code for each run of GRAM bytes."""
    letters = np.frombuffer(text.ljust(GRAM), np.uint8).astype(np.uint32)
    n = len(letters) - GRAM + 1
    mixed = letters[:n].copy()
    for i in range(1, GRAM):
        mixed = mixed * np.uint32(16777619) ^ letters[i:n + i]
    mixed *= np.uint32(2654435761)
    return (mixed ^ mixed >> np.uint32(15)).tobytes()


@lru_cache(maxsize=4)
def _compressors(toxic: bytes, ordinary: bytes) -> list[zstandard.ZstdCompressor]:
    # Filler of equal length keeps all other offsets, and so their price, the same.
    filler = np.random.default_rng(0).bytes(len(toxic))
    return [zstandard.ZstdCompressor(level=3, write_checksum=False, write_content_size=False, write_dict_id=False,
                                     dict_data=zstandard.ZstdCompressionDict(
                                         first + ordinary, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for first in (filler, toxic)]


def _savings(model: ToxicityModel, text: str) -> list[int]:
    """Bytes saved by the toxic dictionary in each window."""
    plain, toxic = _compressors(model.toxic, model.ordinary)
    codes = _codes(b" %b " % b" ".join(text.lower().encode().split()))
    windows = (codes[i:i + WINDOW_BYTES] for i in range(0, len(codes), WINDOW_BYTES))
    return [len(plain.compress(w)) - len(toxic.compress(w)) for w in windows]


def _features(model: ToxicityModel, text: str) -> list[float]:
    saved = np.array(_savings(model, text), float) if text.strip() and model.toxic else np.zeros(1)
    return [1.0, saved.mean(), saved.max() / 4, np.log1p(np.maximum(saved - 4, 0).sum())]


def _words_in_context(texts: list[str]) -> Counter:
    """Words by the number of distinct neighbourhoods they occur in; copies of a
    document share theirs, so a much copied text counts once."""
    seen = set()
    for text in texts:
        words = text.lower().encode().split()
        seen.update(zip([b"", *words], words, [*words[1:], b""]))
    return Counter(word for _, word, _ in seen)


def _grams(words: Counter) -> Counter:
    found = Counter()
    for word, n in words.items():
        padded = b" %b " % word
        for gram in {padded[i:i + GRAM] for i in range(len(padded) - GRAM + 1)}:
            found[gram] += n
    return found


def _toxic_runs(toxic: Counter, ordinary: Counter, ratio: float = 10, least: int = 10) -> Counter:
    """Character runs that are ``ratio`` times as frequent in toxic text."""
    seen, usual = _grams(toxic), _grams(ordinary)
    scale = ratio * toxic.total() / max(1, ordinary.total())
    strong = {gram for gram, n in seen.items() if n >= least and n > scale * (usual[gram] + 1)}
    runs = Counter()
    for word, n in toxic.items():
        padded, start = b" %b " % word, None
        for i in range(len(padded) - GRAM + 2):
            if padded[i:i + GRAM] in strong and i <= len(padded) - GRAM:
                start = i if start is None else start
            elif start is not None:
                if i - start > 1:
                    runs[padded[start:i + GRAM - 1]] += n
                start = None
    return runs


def _dictionary(parts: Counter, size: int = 1500) -> bytes:
    """The most frequent parts, the best ones last, where matches are cheapest."""
    best = sorted(parts, key=lambda part: (-parts[part], part))[:size]
    return b"".join(_codes(part) for part in reversed(best))


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.1) -> tuple[float, ...]:
    """Newton's method for a logistic regression."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return tuple(w)


def fit(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Learns dictionaries from two thirds of the texts and the curve from the rest.

    Without texts of both classes there is nothing to tell apart: every score is then
    about the share of toxic texts, and close to 0 without any texts.
    """
    learn, check = ([[t for i, t in enumerate(texts) if (i % 3 == 2) == held] for texts in (toxic, ordinary)]
                    for held in (False, True))
    words = [_words_in_context(texts) for texts in learn]
    for_ordinary = Counter({b" %b " % word: n for word, n in words[1].items()})
    model = ToxicityModel(_dictionary(_toxic_runs(*words)), _dictionary(for_ordinary), ())
    x = np.array([_features(model, t) for texts in check for t in texts]).reshape(-1, 4)
    y = np.array([1.0] * len(check[0]) + [0.0] * len(check[1]))
    weights = _logistic(x, y) if len(y) else (-10.0, 0.0, 0.0, 0.0)
    return ToxicityModel(model.toxic, model.ordinary, weights)


def fit_on_labels(documents: DataFrame, labels: DataFrame, toxic_documents: int = TOXIC_DOCUMENTS,
                  ordinary_documents: int = ORDINARY_DOCUMENTS) -> ToxicityModel:
    """Fits on a bounded sample of labelled documents, drawn by a hash of their id."""
    texts = []
    for toxic, n in ((1, toxic_documents), (0, ordinary_documents)):
        chosen = labels.where(F.col("toxic") == toxic).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n)
        # At most n ids, so their size is bounded.
        rows = documents.join(F.broadcast(chosen), "doc_id", "left_semi").select("doc_id", "text")
        texts.append([r.text or "" for r in sorted(rows.collect(), key=lambda r: (r.doc_id * 2654435761 % 2 ** 32, r.doc_id))])
    return fit(*texts)


def score(text: Column, model: ToxicityModel) -> Column:
    """Score from 0 to 1 for whole texts; null and blank texts count as texts without
    any evidence."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        weights = np.array(model.weights)
        x = np.array([_features(model, t or "") for t in texts]).reshape(-1, len(weights))
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))))

    return scored(text)


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def fitted(spark: SparkSession, root: str) -> ToxicityModel:
    labels = read(spark, root, "labels").where(~is_held_out(F.col("doc_id")))
    return fit_on_labels(read(spark, root, "documents"), labels)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document."""
    documents = read(spark, root, "documents")
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                              score(F.col("text"), fitted(spark, root)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents that are not toxic, with all their columns."""
    return documents.where(score(F.col("text"), model) < TOXIC_FROM)
