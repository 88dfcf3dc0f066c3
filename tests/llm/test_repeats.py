"""Repeated passages against a count of every window."""

import random
from collections import Counter

import pytest

from starloom.llm import repeats
from starloom.llm.byte_repeats import remove_repeated_bytes
from starloom.llm.word_repeats import remove_repeated_passages

SCHEMA = "doc_id long, text string, spans string, text_key string, runs int"


def made_up_texts():
    """Random words with shared passages, copies, constant and periodic stretches, made up for the test."""
    rng = random.Random(5)
    word = lambda: rng.choice(["ab", "Ab", "é", "x", "longer", "of", "the", "z9"]) + str(rng.randrange(60))
    passages = [[word() for _ in range(rng.randrange(8, 60))] for _ in range(6)]
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randrange(1, 5)):
            words += [word() for _ in range(rng.randrange(0, 50))]
            passage = list(rng.choice(passages))
            if rng.random() < 0.4:
                passage[rng.randrange(len(passage))] = word()
            words += passage[rng.randrange(4) :]
        texts.append(rng.choice([" ", "\n", "\t "]).join(words))
    texts += [texts[0], texts[0], texts[1], None, "", " \n ", "a", "a " * 90, "a " * 50 + "b", "one two three " * 40, "\x0b".join(texts[2].split())]
    return texts


def kept_tokens(all_tokens, length):
    starts = Counter(tuple(t[i : i + length]) for t in all_tokens for i in range(len(t) - length + 1))
    for t in all_tokens:
        gone = {i + j for i in range(len(t) - length + 1) if starts[tuple(t[i : i + length])] > 1 for j in range(length)}
        yield [x for i, x in enumerate(t) if i not in gone], gone


@pytest.mark.parametrize("length", [5, 20])
def test_words_match_a_count_of_every_window(spark, length):
    texts = made_up_texts()
    rows = [(i if i % 9 else None, t, "clash", "clash", 1) for i, t in enumerate(texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(7), length=length).collect()
    want = [(r[0], len((r[1] or "").encode().split()), len(gone), b" ".join(kept).decode()) for r, (kept, gone) in
            zip(rows, kept_tokens([(t or "").encode().split() for t in texts], length))]
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in got) == Counter(want)
    assert all(sum(s.end - s.first for s in r.spans) == r.n_removed for r in got)


@pytest.mark.parametrize("length", [30, 150])
def test_bytes_match_a_count_of_every_string(spark, length):
    texts = made_up_texts()
    rows = [(i, t, "clash", "clash", 1) for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in remove_repeated_bytes(spark.createDataFrame(rows, SCHEMA).repartition(7), length=length).collect()}
    for i, (kept, gone) in enumerate(kept_tokens([(t or "").encode() for t in texts], length)):
        runs = sum(x - 1 not in gone for x in gone)
        assert (bytes(got[i].kept), got[i].n_removed, len(got[i].spans), got[i].n_bytes) == (bytes(kept), len(gone), runs, len((texts[i] or "").encode()))


def test_crowded_grams_are_dealt_to_several_buckets(spark, monkeypatch):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash", "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    monkeypatch.setattr(repeats, "WINDOWS_PER_GRAM", 3)
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(docs, length=20).collect()}
    assert got == {i: len(gone) for i, (_, gone) in enumerate(kept_tokens([(t or "").encode().split() for t in texts], 20))}


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(empty).count() == 0
    assert remove_repeated_bytes(empty).count() == 0
