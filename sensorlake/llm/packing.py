"""Packing of tokenised documents into training sequences of a fixed length.

Bounded-space online packing: every partition keeps ``OPEN_WINDOWS`` sequences open.
A document goes where it leaves the least room; if it fits nowhere, the fullest window
is finished and a new one opened.  Documents longer than a sequence fill whole ones
first.  At its end a partition joins what is still open, cutting documents where a
sequence is full, so at most one unfinished sequence per partition remains.  Those are
joined in the same way across partitions.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from sensorlake.llm.tables import keep, read

SEQUENCE_TOKENS = 4096
OPEN_WINDOWS = 64
END_OF_DOCUMENT = 2
TOKEN_BYTES = 4
# Unfinished sequences of so many partitions are joined in one task, 16 kB each.
PARTITIONS_JOINED = 1000
CACHED_CHARS = 3_000_000
# Small Latin letters: nothing to normalise, and no place to cut a word.
PLAIN_WORD = re.compile("[a-zß-öø-ÿ]+")
# Ids of documents are text on the way, as pandas would round large numbers beside null ones.
PIECES = "doc_id string, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids binary"


class WordEncoder:
    """Token ids as little-endian 32-bit numbers.

    The tokenizer never joins text across a space, so each word between spaces is
    encoded once and remembered.  Plain words go to a copy of the tokenizer that neither
    normalises nor looks for places to cut, which takes half the time.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.for_plain_words = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.for_plain_words.normalizer = normalizers.Sequence([])
        self.for_plain_words.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def encode(self, text: str) -> bytes:
        words = (text.lower() if text.isascii() else text).replace("\n", " ").split(" ")
        new = [word for word in set(words) if word not in self.known]
        if self.known_chars > CACHED_CHARS:
            self.known, self.known_chars, new = {}, 0, list(set(words))
        plain = [word for word in new if PLAIN_WORD.fullmatch(word)]
        if plain:
            self._learn(plain, self.for_plain_words)
        if len(plain) < len(new):
            self._learn([word for word in new if not PLAIN_WORD.fullmatch(word)], self.tokenizer)
        return b"".join(map(self.known.__getitem__, words))

    def _learn(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Encodes many words in one call and tells their tokens apart by position."""
        encoded = tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        word_starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        first = TOKEN_BYTES * np.searchsorted([start for start, _ in encoded.offsets], word_starts)
        self.known_chars += int(word_starts[-1])
        self.known.update(zip(words, (ids[a:b] for a, b in pairwise(first.tolist()))))


@lru_cache(maxsize=1)
def encoder_of(path: str) -> WordEncoder:
    """Kept by each worker process from task to task."""
    return WordEncoder(path)


class Piece:
    """A stretch of one document's tokens."""
    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id: str | None, start: int, ids: bytes, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def __len__(self) -> int:
        return len(self.ids) // TOKEN_BYTES

    def cut(self, tokens: int) -> tuple[Piece, Piece]:
        at = tokens * TOKEN_BYTES
        return (Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc_id, self.start + tokens, self.ids[at:], self.doc_tokens))


Window = list[Piece]


def pack_online(documents: Iterable[Piece], size: int, open_windows: int) -> Iterator[tuple[Window, bool]]:
    """(sequence, finished) in the order they are closed; at most the last is unfinished."""
    windows: list[Window] = [[] for _ in range(open_windows)]
    room = [size] * open_windows
    for piece in documents:
        while len(piece) >= size:
            full, piece = piece.cut(size)
            yield [full], True
        if not len(piece):
            continue
        best = min((free for free in room if free >= len(piece)), default=None)
        if best is None:
            best = min(room)
            at = room.index(best)
            yield windows[at], True
            windows[at], room[at] = [], size
        else:
            at = room.index(best)
        windows[at].append(piece)
        room[at] -= len(piece)
    # Nearly full windows are finished as they are; this cuts the fewest documents.
    by_room = sorted(range(open_windows), key=room.__getitem__)
    yield from ((windows[at], True) for at in by_room if room[at] <= size // 256)
    for window in join((piece for at in by_room if room[at] > size // 256 for piece in windows[at]), size):
        yield window, sum(map(len, window)) == size


def join(pieces: Iterable[Piece], size: int) -> Iterator[Window]:
    """Fills one sequence after the other, cutting pieces where one is full."""
    window, room = [], size
    for piece in pieces:
        while len(piece) >= room:
            head, piece = piece.cut(room)
            yield [*window, head]
            window, room = [], size
        if len(piece):
            window.append(piece)
            room -= len(piece)
    if window:
        yield window


def _rows(window: Window, sequence_id: int, with_ids: bool) -> Iterator[tuple]:
    offset = 0
    for p in window:
        yield p.doc_id, p.start, len(p), zlib.crc32(p.ids), p.doc_tokens, sequence_id, offset, p.ids if with_ids else None
        offset += len(p)


def _frames(rows: Iterable[tuple], columns: list[str], size: int = 1_000) -> Iterator[pd.DataFrame]:
    batch = []
    for row in rows:
        batch.append(row)
        if len(batch) == size:
            yield pd.DataFrame(batch, columns=columns)
            batch = []
    yield pd.DataFrame(batch, columns=columns)


def pack(documents: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, open_windows: int = OPEN_WINDOWS,
         with_ids: bool = False) -> DataFrame:
    """One row for each piece of a document: its place in the document and in its
    sequence, a checksum of its ids and, on request, the ids themselves.

    A null text counts as empty; an empty document is its end token alone.  Repeated
    rows are packed as often as they occur.
    """
    columns = [part.split()[0] for part in PIECES.split(", ")]

    def pieces(frames: Iterator[pd.DataFrame]) -> Iterator[Piece]:
        encoder = encoder_of(tokenizer)
        for frame in frames:
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = encoder.encode(text or "") + END_OF_DOCUMENT.to_bytes(TOKEN_BYTES, "little")
                yield Piece(doc_id, 0, ids, len(ids) // TOKEN_BYTES)

    def in_partition(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = TaskContext.get().partitionId() << 32

        def rows() -> Iterator[tuple]:
            for n, (window, finished) in enumerate(pack_online(pieces(frames), size, open_windows)):
                yield from ((*row, not finished) for row in _rows(window, first + n, with_ids or not finished))

        return _frames(rows(), [*columns, "unfinished"])

    def across_partitions(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(["sequence_id", "offset"])
        rest = (Piece(r.doc_id, r.start, r.ids, r.doc_tokens) for r in frame.itertuples())
        # Above all ids of single partitions, and apart for each group.
        first = (1 << 62) + int(frame["sequence_id"].iloc[0])
        rows = [row for n, window in enumerate(join(rest, size)) for row in _rows(window, first + n, with_ids)]
        return pd.DataFrame(rows, columns=columns)

    packed = keep(documents.select(F.col("doc_id").cast("string"), "text").mapInPandas(
        in_partition, f"{PIECES}, unfinished boolean"), "packed")
    group = F.shiftright("sequence_id", 32) / PARTITIONS_JOINED
    rest = packed.where("unfinished").drop("unfinished").groupBy(group.cast("long")).applyInPandas(across_partitions, PIECES)
    return packed.where("not unfinished").drop("unfinished").unionByName(rest).withColumn(
        "doc_id", F.col("doc_id").cast("long"))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return pack(read(spark, root, "documents"), tokenizer_path()).drop("ids")
