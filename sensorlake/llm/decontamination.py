"""Removal of benchmark passages from training text.

All benchmark items go into one generalised suffix automaton over words.  A document's
words are streamed through it, which gives for every word the longest stretch ending
there that some item holds.  Stretches of at least ``WINDOW`` words count as leaked, and
so does a whole item of fewer words.

The benchmark is sent to the workers in blocks of at most ``BLOCK_WORDS`` words; a
larger benchmark takes several passes, so no worker holds more than one block.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.tables import keep, read

WINDOW = 10
BLOCK_WORDS = 1_000_000
# A document is dropped when more than this share of its words is leaked.
MAX_COVERAGE = 0.5
# The words: digits, letters and everything beyond ASCII; the rest of ASCII separates.
WORD = re.compile("[0-9A-Za-z\u0080-\U0010ffff]+")
NORMALISED = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or bytes([c]).isalnum() else 32 for c in range(256))
LEAKS = "struct<n_words: long, spans: array<struct<start: int, end: int>>, items: array<string>>"


def words_of(text: str) -> list[bytes]:
    return text.encode().translate(NORMALISED).split()


class SuffixAutomaton:
    """All stretches of words of a set of items."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.ids: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        items = [(name, [self.ids.setdefault(w, len(self.ids)) for w in words]) for name, words in items if words]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        self.shortest = min([window, *(len(words) for _, words in items)])
        self._note_items(items)

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            known = self.next[last][word]
            return known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        new = self._state({}, 0, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.next[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, word, known)
        return new

    def _state(self, following: dict[int, int], link: int, length: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, last: int, word: int, known: int) -> int:
        """Gives the shorter stretches of a state one of their own."""
        copy = self._state(dict(self.next[known]), self.link[known], self.length[last] + 1)
        self.link[known] = copy
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = copy
            last = self.link[last]
        return copy

    def _note_items(self, items: list[tuple[str, list[int]]]) -> None:
        """Which items hold the window that ends in a state, and which short items end there."""
        self.holders: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str]]] = {}
        for name, words in items:
            state = 0
            for at, word in enumerate(words, 1):
                state = self.next[state][word]
                if at >= self.window:
                    self.holders.setdefault(self._shortened(state), set()).add(name)
            if len(words) < self.window:
                self.short.setdefault(state, []).append((len(words), name))

    def _shortened(self, state: int) -> int:
        """The state of the last ``window`` words of a stretch."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, Iterable[str]]]:
        """(start, end, items) of every leaked stretch; they may overlap."""
        known = np.fromiter((self.ids.get(w, -1) for w in words), np.int64, len(words))
        gaps = np.flatnonzero(np.concatenate([[-1], known, [-1]]) < 0)
        for run in np.flatnonzero(np.diff(gaps) > self.shortest):
            start, end = int(gaps[run]), int(gaps[run + 1]) - 1
            yield from self._matches_of(known[start:end].tolist(), start)

    def _matches_of(self, run: list[int], start: int) -> Iterator[tuple[int, int, Iterable[str]]]:
        state, length = 0, 0
        for end, word in enumerate(run, start + 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            if length >= self.window:
                yield end - length, end, self.holders[self._shortened(state)]
            if self.short:
                above = state
                while above > 0:
                    for n, name in self.short.get(above, ()):
                        if n <= length:
                            yield end - n, end, (name,)
                    above = self.link[above]


def merged(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans become one."""
    found: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if found and start <= found[-1][1]:
            found[-1] = (found[-1][0], max(end, found[-1][1]))
        else:
            found.append((start, end))
    return found


def item_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items with their words, in blocks; items without an id or words are left out."""
    block, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").dropna().toLocalIterator():
        words = words_of(row.text)
        if block and size + len(words) > block_words:
            yield block
            block, size = [], 0
        block.append((row.item_id, words))
        size += len(words)
    if block:
        yield block


@lru_cache(maxsize=1)
def automaton_of(items: Broadcast, window: int) -> SuffixAutomaton:
    """Kept by each worker process from task to task."""
    return SuffixAutomaton(items.value, window)


def _search(items: Broadcast, window: int):
    @F.pandas_udf(LEAKS)
    def leaks(texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
        automaton, rows = automaton_of(items, window), []
        for text, spans, names in zip(texts, earlier["spans"], earlier["items"]):
            words = words_of(text or "")
            found = list(automaton.matches(words))
            spans = [(s["start"], s["end"]) for s in (spans if spans is not None else ())]
            rows.append((len(words), [{"start": a, "end": b} for a, b in merged(spans + [m[:2] for m in found])],
                         sorted({*(names if names is not None else ()), *(name for m in found for name in m[2])})))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return leaks


def find_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
               block_words: int = BLOCK_WORDS) -> DataFrame:
    """(document, leaks): each row as it was, and its leaked spans in words with the
    benchmark items they come from.  A null text has no words."""
    rows = documents.select(F.struct("*").alias("document"), F.lit(None).cast(LEAKS).alias("leaks"))
    blocks = 0
    for block in item_blocks(benchmark, block_words):
        rows = keep(rows, "leaks") if blocks else rows
        search = _search(documents.sparkSession.sparkContext.broadcast(block), window)
        rows = rows.select("document", search(F.col("document.text"), F.col("leaks")).alias("leaks"))
        blocks += 1
    if not blocks:
        search = _search(documents.sparkSession.sparkContext.broadcast([]), window)
        rows = rows.select("document", search(F.col("document.text"), F.col("leaks")).alias("leaks"))
    return rows


def n_leaked(leaks: Column) -> Column:
    return F.aggregate(leaks["spans"], F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the given spans of words."""
    places = [m.span() for m in WORD.finditer(text)]
    cuts = [(0, 0), *((places[a][0], places[b - 1][1]) for a, b in spans), (len(text), len(text))]
    return "".join(text[end:start] for (_, end), (start, _) in pairwise(cuts))


def _cut(text: Column, spans: Column) -> Column:
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([without_spans(t, [(s["start"], s["end"]) for s in cuts]) if t and len(cuts) else t
                          for t, cuts in zip(texts, spans)], dtype=object)

    return F.pandas_udf(cut, "string")(text, spans)


def remove_leaks(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                 max_coverage: float = MAX_COVERAGE) -> DataFrame:
    """The documents with all their columns, leaked spans cut out of ``text`` and
    ``n_chars`` corrected.  A document with more than ``max_coverage`` of its words
    leaked goes as a whole."""
    found = find_leaks(documents, benchmark, window)
    kept = found.where(n_leaked(F.col("leaks")) <= max_coverage * F.col("leaks.n_words"))
    cut = kept.withColumn("cut", _cut(F.col("document.text"), F.col("leaks.spans")))
    changed = {"text": F.col("cut"),
               "n_chars": F.when(F.size("leaks.spans") > 0, F.length("cut").cast(documents.schema["n_chars"].dataType))
               .otherwise(F.col("document.n_chars")) if "n_chars" in documents.columns else None}
    return cut.select(*[(changed[c] if c in changed else F.col("document")[c]).alias(c) for c in documents.columns])


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document the words it shares with benchmark items, and which items."""
    found = find_leaks(read(spark, root, "documents").select("doc_id", "text"), read(spark, root, "benchmark"))
    return found.select(
        "document.doc_id", "leaks.n_words", n_leaked(F.col("leaks")).alias("n_hit"),
        F.size("leaks.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("leaks.items", ","), 256).alias("items_sha256"),
    ).withColumn("contaminated", F.col("n_hit") > 0)
