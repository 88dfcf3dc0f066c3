import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starloom.llm.text_likelihood import score_likelihood

# Texts made up for the test: repeats, capitals, other scripts, control bytes, none and long ones.
TEXTS = [
    "the cat sat on the mat", "The cat sat on the MAT", "the cat sat on the mat", None, "", " \t\n", "naïve café 猫 猫",
    "zebra", "a\x1cb a b", "aaaa " * 300, "the dog sat on the log and the cat on the mat. " * 5,
]


def by_hand(texts, learned):
    """The same scores by dictionaries, one byte at a time."""
    seen = defaultdict(Counter)
    coded = [b"\xfe" * 5 + (t or "").encode() + b"\xff" for t in texts]
    for t, learn in zip(coded, learned):
        for i in range(5, len(t)) if learn else ():
            for order in range(6):
                seen[t[i - order : i]][t[i]] += 1
    words = [re.findall(rb"[^\x20\x09-\x0D]+", t[5:-1].lower()) + [b"\xff"] for t in coded]
    count = Counter(w for ws, learn in zip(words, learned) if learn for w in ws)
    total = sum(count.values())
    out = []
    for t, ws in zip(coded, words):
        score = 0.0
        for i in range(5, len(t)):
            excluded = set()
            for order in range(5, -1, -1):
                offers = {b: n for b, n in seen[t[i - order : i]].items() if b not in excluded}
                if t[i] in offers:
                    score += math.log10(offers[t[i]] / (sum(offers.values()) + len(offers)))
                    break
                if offers:
                    score += math.log10(len(offers) / (sum(offers.values()) + len(offers)))
                excluded |= set(offers)
            else:
                score -= math.log10(255 - len(excluded))
        base = sum(math.log10((count[w] + 0.5) / (total + 0.5 * (len(count) + 1))) for w in ws)
        out.append((len(ws), sum(count[w] > 0 for w in ws), total, base, score))
    return out


@pytest.mark.parametrize("chunk", [1 << 24, 40])
def test_scores_equal_a_model_of_dictionaries(spark, chunk):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string").repartition(3)
    got = {r.doc_id: r for r in score_likelihood(docs, lambda i: i % 4 != 0, chunk_bytes=chunk).collect()}
    want = by_hand(TEXTS, [i % 4 != 0 for i in range(len(TEXTS))])
    assert len(got) == len(TEXTS)
    for i, row in enumerate(want):
        assert got[i].held_out == (i % 4 == 0)
        assert tuple(got[i])[2:5] == row[:3]
        assert got[i].base_score == pytest.approx(row[3], rel=1e-6)
        assert got[i].score == pytest.approx(row[4], rel=1e-5)


def test_texts_longer_than_a_chunk_are_scored_whole(spark):
    texts = ["one two three four " * 40, "short", "x" * 500]
    docs = spark.createDataFrame(enumerate(texts), "doc_id int, text string")
    got = [tuple(r)[2:] for r in score_likelihood(docs, chunk_bytes=512).orderBy("doc_id").collect()]
    for row, want in zip(got, by_hand(texts, [True] * 3)):
        assert row == pytest.approx(want, rel=1e-5)


def test_repeated_rows_null_ids_and_nothing_to_learn(spark):
    docs = spark.createDataFrame([(None, "ab"), (1, "ab"), (1, "ab")], "doc_id int, text string")
    assert len({r.score for r in score_likelihood(docs).collect()}) == 1 and score_likelihood(docs).count() == 3
    blind = score_likelihood(docs, lambda i: F.lit(False)).first()
    assert blind.score == pytest.approx(-3 * math.log10(255), rel=1e-6) and blind.base_score == 0 and blind.train_tokens == 0
    assert score_likelihood(docs.limit(0)).collect() == []


def test_held_out_documents_are_likelier_than_shuffled_ones(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    mixed = docs.select((-1 - F.col("doc_id")).alias("doc_id"), F.array_join(F.shuffle(F.split("text", "")), "").alias("text"))
    scores = score_likelihood(docs.union(mixed), lambda i: (i >= 0) & (i % 5 != 1)).where("held_out")
    held = {r.doc_id: r.score for r in scores.collect()}
    pairs = [(s, held[-1 - i]) for i, s in held.items() if i >= 0]
    assert sum(a > b for a, b in pairs) > 0.95 * len(pairs)
