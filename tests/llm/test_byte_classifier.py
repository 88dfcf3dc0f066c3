"""The byte network on held-out texts made up for the test."""

import random

from starloom.llm.byte_classifier import chunks, score_quality


def text(rng, good):
    words = ["".join(rng.choice("aeioustrnl") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(40, 160))]
    if not good:
        at, kind = rng.randrange(len(words) - 25), rng.randrange(4)
        for i in range(at, at + 25):
            words[i] = [words[i].upper() + "!!", words[i] + "***", words[i] + " |", words[at + (i - at) // 8 * 8]][kind]
    return " ".join(words)


def test_held_out_accuracy(spark):
    rng = random.Random(2)
    rows = [(i, text(rng, i % 4 > 0), int(i % 4 > 0), "clash") for i in range(900)]
    docs = spark.createDataFrame(rows + [(900, None, None, ""), (901, "", None, "")], "doc_id long, text string, label int, score string")
    got = {r.doc_id: r for r in score_quality(docs, docs.where("doc_id < 600")).collect()}
    right = sum(got[i].predicted == (i % 4 > 0) for i in range(600, 900))
    assert right >= 285 and 0 <= got[900].score == got[901].score <= 1
    assert score_quality(docs.limit(0), docs.limit(0)).count() == 0


def test_chunks_cover_every_byte():
    """A mark anywhere in a text, or past a long stretch, reaches some chunk."""
    for n in (1, 15, 16, 17, 1000):
        inputs, first = chunks([b"a" * 7, b"a" * (n - 1) + b"|", b""])
        bar = 6
        assert inputs[first[1] : first[2], bar::11].max() > 0 and inputs[: first[1], bar::11].max() == 0
