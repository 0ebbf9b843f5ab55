"""Piece numbers against the sentencepiece library's own encoding of the same model file."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from tidemark.llm import pieces

WORDS = "the international running http://www.example.com/index.html __init__(self): naïve Straße ñandú 中文 🙂 12345 ,,,,".split()


@pytest.fixture(scope="module")
def model():
    return pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def texts():
    rng = random.Random(6)
    made = ["".join(rng.choice("abcdeinorstThé  \n1.,") for _ in range(rng.randrange(80))) for _ in range(800)]
    made += [" ".join(rng.choice(WORDS) for _ in range(9)) for _ in range(200)]
    return ["", " ", "   x  ", "x" * 3000, " " * 40 + "a", "a\tb\r\n\x00", *made]


def test_numbers_equal_the_library_and_decode_to_the_text(model):
    library = SentencePieceProcessor(model_proto=model.model)
    for text, ids in zip(texts(), model.encode_all(texts()), strict=True):
        assert ids.tolist() == library.encode(text)
        assert model.decode(ids.tolist()) == text


def test_unigram_paths_score_as_high_as_the_library_finds(model):
    proto = ModelProto.FromString(model.model)
    proto.trainer_spec.model_type = 1
    unigram = pieces.PieceModel(proto.SerializeToString())
    library = SentencePieceProcessor(model_proto=unigram.model)
    plain = [t for t in texts() if t.isascii() and t.isprintable() and "  " not in t]
    for text, ids in zip(plain, unigram.encode_all(plain), strict=True):
        total = [sum(proto.pieces[i].score for i in found) for found in (ids.tolist(), library.encode(text))]
        assert total[0] == pytest.approx(total[1])


def test_tables(spark, model):
    rows = spark.createDataFrame([(1, "Hello  world\n", "x"), (1, None, None), (None, "", "y")], "doc_id long, text string, pieces string")
    got = pieces.decode(pieces.encode(rows, model), model).collect()
    assert [r.decoded for r in got] == ["Hello  world\n", "", ""] and got[1].pieces == []
    assert pieces.encode(rows.limit(0), model).count() == 0
