"""Ids, offsets and decoded texts against the sentencepiece library, with and without a character map."""

import hashlib
import os
import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, NormalizerSpec

from sensorlake.llm import pieces

TEXTS = ["", " ", "   ", "Two  spaces, a\ttab\nand  a line ", "Zürich 中文 龘😀 ▁ literal", "<s> </s> <0x0A>", "\x00\x01 control",
         "Ｗｉｄｅ ﬁne é ①  ﷺ ¨", "\x01", "word" * 2000, "ab " * 3000, "中" * 500]


def model(character_map: bool, byte_pieces: bool = True, **changes) -> bytes:
    with open(pieces.model_path(), "rb") as file:
        proto = ModelProto.FromString(file.read())
    if character_map:
        spec = NormalizerSpec.FromString(SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec())
        proto.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    if not byte_pieces:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            piece.type = piece.NORMAL if piece.type == piece.BYTE else piece.type
    for name, value in changes.items():
        setattr(proto.normalizer_spec, name, value)
    return proto.SerializeToString()


@pytest.mark.parametrize("proto", [model(False), model(True), model(True, remove_extra_whitespaces=True),
                                   model(True, remove_extra_whitespaces=True, add_dummy_prefix=False),
                                   model(True, byte_pieces=False)],
                         ids=["plain", "mapped", "single spaces", "no first space", "unknown characters"])
def test_pieces_equal_those_of_the_library(proto):
    library, own, draw = SentencePieceProcessor(model_proto=proto), pieces.PieceEncoder(proto), random.Random(1)
    made_up = ["".join(draw.choices("ab éö ▁\n\tＨｅ①ﬁ가ᄀ中龘😀 　¨<s>\x00\x01ﷺ", k=draw.randrange(30))) for _ in range(500)]
    for text in TEXTS + made_up:
        expected = library.encode(text, return_type="proto").pieces
        ids, offsets = own.encode(text)
        assert ids.tolist() == [p.id for p in expected]
        if expected:
            assert offsets.tolist() == [p.begin for p in expected] + [expected[-1].end]
        else:
            assert len(offsets) == 1


def test_spans_give_the_text_back(spark):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([None, *TEXTS])], "doc_id long, text string")
    found = pieces.encoded(rows, pieces.model_path()).collect()
    assert len(found) == len(TEXTS) + 1
    for doc_id, tokens in found:
        text = [None, *TEXTS][doc_id]
        spans = [(text or "").encode()[a:b] for a, b in zip(tokens.offsets, tokens.offsets[1:])]
        assert len(spans) == len(tokens.ids) and b"".join(spans) == (text or "").encode()


def test_digests_of_documents(spark, tmp_path):
    rows = list(enumerate([None, *TEXTS, TEXTS[3]]))
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("x"))
    frame.write.parquet(f"{tmp_path}/documents.parquet")
    library = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = set()
    for doc_id, text in rows:
        ids = library.encode(text or "")
        expected.add((doc_id, len(ids), sha(",".join(map(str, ids))), sha(library.decode(ids))))
    assert {tuple(r) for r in pieces.encode_documents(spark, str(tmp_path)).collect()} == expected


def test_other_models_are_refused():
    with open(pieces.model_path(), "rb") as file:
        proto = ModelProto.FromString(file.read())
    proto.trainer_spec.model_type = 1
    with pytest.raises(ValueError):
        pieces.PieceEncoder(proto.SerializeToString())
