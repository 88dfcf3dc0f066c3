"""Near-duplicate groups against a comparison of all pairs of made-up texts."""

import random

import pytest

from starloom.llm import shingle_join
from starloom.llm.components import components
from starloom.llm.shingle_join import near_duplicates


def made_up_texts(count=260):
    rng = random.Random(11)
    word = lambda: rng.choice(["ab", "é", "x", "of", "The", "z9"]) + str(rng.randrange(400))
    bases = [[word() for _ in range(rng.choice([3, 5, 6, 8, 9, 12, 14, 40, 120]))] for _ in range(40)]
    notice = [word() for _ in range(30)]
    texts = []
    for _ in range(count):
        words = list(rng.choice(bases))
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(words))
            words[at : at + rng.randrange(2)] = [word()]
        if rng.random() < 0.2:
            words += notice
        texts.append(" ".join(words))
    return [*texts, texts[0].upper(), None, "", " \n", "One", "one", "a b", "b a", "a  b", *["a " * 30] * 3]


def all_pairs(texts, percent):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), x) for i, (s, x) in enumerate(zip(sets, label))}


@pytest.mark.parametrize("block", [1024, 7])
def test_matches_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, set_key string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs.repartition(6)).collect()}
    assert got == all_pairs(texts, 75)


def test_empty_table_and_null_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "A b c"), (None, "d")], "doc_id long, text string")
    assert sorted(map(str, (r.component_id for r in near_duplicates(docs).collect()))) == ["4", "4", "None"]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (160, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert {got[i] for i in range(11, 61)} == {10} and {got[i] for i in range(101, 160)} == {100} and got[160] == 5


@pytest.mark.parametrize("changed, groups", [(12, 4000), (23, 1)])
def test_many_short_pages_of_one_template(spark, changed, groups):
    """Pages made up for the test that differ in one word: too different in the middle, alike at the end."""
    words = [f"w{i}" for i in range(24)]
    pages = [(i, " ".join([*words[:changed], f"x{i}", *words[changed + 1 :]])) for i in range(4000)]
    got = near_duplicates(spark.createDataFrame(pages, "doc_id long, text string"))
    assert got.select("component_id").distinct().count() == groups
