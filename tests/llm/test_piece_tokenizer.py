"""Encoding against the SentencePiece library, and exact round trips."""

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from starloom.llm.piece_tokenizer import Encoder, PieceModel, decode_pieces, default_model, encode_pieces

TEXTS = ["Hello world", "", " ", "  two  spaces  ", "a\nb\n\n c", "naïve café 😀 日本語", "x" * 300, "the " * 50, "tab\there\r\n", "\x00 null", "thththeontionly ofthe"]


@pytest.fixture(scope="module")
def model():
    return PieceModel(open(default_model().removeprefix("file://"), "rb").read())


def test_scores_match_the_library(model):
    """The library gets the same pieces and log scores as a unigram model."""
    raw = open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb").read()
    proto = sentencepiece_model_pb2.ModelProto.FromString(raw)
    proto.trainer_spec.model_type = 1
    for piece, score in zip(proto.pieces, model.scores):
        piece.score = score
    library = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choice(["th", "e", " ", "on", "é", "ß", "\n", "tion", "Z", "7", "."]) for _ in range(rng.randrange(80))) for _ in range(400)]
    encoder = Encoder(model)
    ids, counts = encoder.encode([t.encode() for t in texts])
    total = lambda x: sum(model.scores[i] for i in x)
    at = 0
    for text, n in zip(texts, counts):
        mine, want = ids[at : at + n].tolist(), library.encode(text)
        at += n
        assert mine == want or abs(total(mine) - total(want)) < 1e-4, text  # equal scores may split differently


def test_short_and_long_words_are_split_alike(model):
    encoder = Encoder(model)
    words = ["▁otherwise", "é日😀q", "internationalization", "z"]
    ids, counts = encoder._many([w.encode() for w in words])
    assert ids.tolist() == [i for w in words for i in encoder._one(w.encode())] and len(counts) == len(words)


def test_round_trip_keeps_other_columns(spark):
    rows = [(i, t, "clash", 1.5) for i, t in enumerate([*TEXTS, None, "a▁b"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, exact string, score double")
    got = {r.doc_id: r for r in encode_pieces(docs, default_model()).collect()}
    assert all(got[i].exact for i in range(len(rows) - 1)) and not got[len(rows) - 1].exact
    assert got[1].piece_ids == [] and got[0].score == 1.5 and got[0].n_pieces == len(got[0].piece_ids)
    assert encode_pieces(docs.limit(0), default_model()).count() == 0


def test_stored_pieces_become_texts_again(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    encode_pieces(docs, default_model()).drop("text").write.parquet(f"{scratch}/pieces")
    stored = spark.read.parquet(f"{scratch}/pieces")
    got = {r.doc_id: r for r in decode_pieces(stored, default_model()).collect()}
    assert [got[i].text for i in range(len(TEXTS))] == TEXTS and got[0].n_pieces == len(got[0].piece_ids)
    assert decode_pieces(spark.sql("select cast(null as array<int>) piece_ids"), default_model()).first().text is None
