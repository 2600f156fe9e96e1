"""Texts as SentencePiece ids and back, with the place of every piece in the original text.

A text is normalised first: at each place the longest entry of the model's character map
replaces what it stands for.  Every character of the result remembers where it came from,
so each piece leads back to the bytes of the original, whatever was replaced or dropped.
The normalised text is cut where no piece can reach across.  The library divides each
different part into pieces once; they are remembered, as most words return often.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec, TrainerSpec

from sensorlake.llm.tables import read

SPACE = "▁"
# ids, and one offset more than ids: piece i covers the bytes from offsets[i] to offsets[i + 1].
TOKENS = "struct<ids: array<int>, offsets: array<int>>"
REMEMBERED_CHARS = 2_000_000
ROWS_AT_ONCE = 500


def one_of(characters: set[str]) -> str:
    """A pattern for any of the characters, and for nothing if there are none."""
    return f"[{''.join(map(re.escape, sorted(characters)))}]" if characters else r"(?!)"


class CharacterMap:
    """Replaces the longest entry at each place, from left to right."""

    def __init__(self, entries: dict[str, str]):
        self.entries = entries
        self.longest = max(map(len, entries), default=0)
        several = [key for key in entries if len(key) > 1]
        # Where an entry may begin; only there are the entries themselves looked up.
        self.starts = re.compile(f"{one_of({key for key in entries if len(key) == 1})}|"
                                 f"{one_of({key[0] for key in several})}(?={one_of({key[1] for key in several})})")

    def found(self, text: str) -> Iterator[tuple[int, int, str]]:
        """(start, end, replacement) without overlaps."""
        free = 0
        for match in self.starts.finditer(text) if self.entries else ():
            start = match.start()
            for end in range(min(start + self.longest, len(text)), start, -1) if start >= free else ():
                if text[start:end] in self.entries:
                    yield start, end, self.entries[text[start:end]]
                    free = end
                    break

    def replace(self, text: str) -> tuple[str, np.ndarray]:
        """The new text, and for each of its characters and its end the place in the old one."""
        parts, places, last = [], [], 0
        for start, end, new in self.found(text):
            parts += text[last:start], new
            places += np.arange(last, start), np.full(len(new), start)
            last = end
        return "".join([*parts, text[last:]]), np.concatenate([*places, np.arange(last, len(text) + 1)])


def byte_places(text: str) -> np.ndarray:
    """The byte at which each character begins in UTF-8, and the number of bytes."""
    if text.isascii():
        return np.arange(len(text) + 1)
    codes = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.concatenate([[0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))])


class PieceEncoder:
    """Encodes with one model, which must merge pairs and know no user-defined pieces."""

    def __init__(self, model: bytes):
        proto, kinds = ModelProto.FromString(model), ModelProto.SentencePiece
        spec = proto.normalizer_spec
        self.map = CharacterMap(dict(SentencePieceNormalizer(model_proto=model).decompile())
                                if spec.precompiled_charsmap else {})
        self.prefix, self.single_spaces = spec.add_dummy_prefix, spec.remove_extra_whitespaces
        several = [p.piece for p in proto.pieces if p.type == kinds.NORMAL and len(p.piece) > 1]
        if proto.trainer_spec.model_type != TrainerSpec.BPE or any(
                p.type == kinds.USER_DEFINED for p in proto.pieces) or any(SPACE in p.lstrip(SPACE) for p in several):
            raise ValueError("only models that merge pairs, with spaces before words and no user-defined pieces")
        letters = {character for character in "".join(several) if character.isalpha()}
        others = set("".join(several)) - letters - {SPACE}
        if any((a in letters) != (b in letters) for piece in several for a, b in pairwise(piece.lstrip(SPACE))):
            letters, others = letters | others, set()
        # Spaces with the word or signs after them, or a character that no longer piece contains.
        self.parts = re.compile(f"{SPACE}*(?:{one_of(letters)}+|{one_of(others)}+)|{SPACE}+|[^{SPACE}]")
        # The parts are normalised already.
        proto.normalizer_spec.CopyFrom(NormalizerSpec(name="identity", add_dummy_prefix=False, remove_extra_whitespaces=False))
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        byte = [int(p.piece[1:-1], 16) if p.type == kinds.BYTE else -1 for p in proto.pieces]
        self.unknown = None if max(byte) >= 0 else next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.lengths = np.array([len(p.piece) if p.type == kinds.NORMAL else b < 0xC0 for p, b in zip(proto.pieces, byte)])
        self.continues = np.array([b & 0xC0 == 0x80 and b > 0 for b in byte])
        self.known: dict[str, bytes] = {}
        self.known_chars = 0

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The text to cut into pieces, and where its characters come from in the original."""
        new, places = self.map.replace(text)
        begin = 0
        if self.single_spaces:
            # Spaces at the beginning and the end go, and all but the first of several.
            while new.startswith(" ", begin) and places[begin] == begin < places[begin + 1]:
                begin += 1
            space = np.frombuffer(new.encode("utf-32-le"), "<u4") == ord(" ")
            kept = np.flatnonzero(~space | ~np.concatenate([[True], space])[:-1])
            new = "".join(np.array(list(new), object)[kept])
            places = places[np.append(kept, len(space))][:len(new.replace(" ", SPACE).rstrip(SPACE)) + 1]
            new = new[:len(places) - 1]
        new = new.replace(" ", SPACE)
        if self.prefix and (new or text and not self.single_spaces):
            new, places = SPACE + new, np.concatenate([[begin], places])
        return new, places

    def ids_of(self, parts: list[str]) -> np.ndarray:
        new = [part for part in set(parts) if part not in self.known]
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars, new = {}, 0, list(set(parts))
        if new:
            found = self.library.encode(new, num_threads=1)
            self.known.update((part, np.array(ids, np.int32).tobytes()) for part, ids in zip(new, found))
            self.known_chars += sum(map(len, new))
        return np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and the bytes of the original text at which pieces begin and the last one ends."""
        new, places = self.normalise(text)
        ids = self.ids_of(self.parts.findall(new))
        # Of several bytes that stand for a character, the last one covers it.
        covered, continues = self.lengths[ids], self.continues[ids]
        covered[:-1][continues[1:] & continues[:-1]] = 0
        ends = np.cumsum(covered)
        if self.unknown is not None and len(ids):
            # Unknown characters in a row are one piece.
            last = np.append((ids[1:] != self.unknown) | (ids[:-1] != self.unknown), True)
            ids, ends = ids[last], ends[last]
        return ids, byte_places(text)[places[np.concatenate([[0], ends])]].astype(np.int32)


@lru_cache(maxsize=1)
def encoder_of(path: str) -> PieceEncoder:
    """Kept by each worker process from task to task."""
    with open(path, "rb") as file:
        return PieceEncoder(file.read())


@lru_cache(maxsize=1)
def library_of(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def lists(arrays: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays))


def encoded(documents: DataFrame, model: str) -> DataFrame:
    """The documents with TOKENS in place of ``text``; null and empty texts have no ids and
    the offset 0."""
    others = documents.drop("text", "tokens")
    names = [*others.columns, "tokens"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(model)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                ids, offsets = zip(*(encoder.encode(text.as_py() or "") for text in part.column(part.num_columns - 1)))
                tokens = pa.StructArray.from_arrays([lists(ids), lists(offsets)], ["ids", "offsets"])
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokens], names)

    return documents.select(*names[:-1], "text").mapInArrow(
        encode, others.withColumn("tokens", F.lit(None).cast(TOKENS)).schema)


def decoded(ids: Column, model: str) -> Column:
    """The texts that the ids stand for."""

    def decode(rows: pa.Array) -> pa.Array:
        library = library_of(model)
        return pa.array((library.decode(row.values.to_numpy().tolist()) if row.is_valid else "" for row in rows), pa.string())

    return F.arrow_udf(decode, "string")(ids)


def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's number of ids, and digests of the ids and of the text they stand for."""
    documents = encoded(read(spark, root, "documents").select("doc_id", "text"), model_path())
    ids = F.col("tokens.ids")
    return documents.select(
        "doc_id", F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(decoded(ids, model_path()), 256).alias("decoded_sha256"))
