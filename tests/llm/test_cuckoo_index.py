"""The cuckoo filter, the index it guards, and groups of copies."""

import numpy as np

from starloom.llm.cuckoo_index import CuckooFilter, DigestIndex, digests, filter_of, find_copies


def test_filter_keeps_every_key_through_deletions_and_growth():
    keys = np.random.default_rng(4).integers(1, 2**63, 5000).astype(np.uint64)
    made = filter_of(keys[:3000])
    assert made.contains(keys[:3000]).all() and made.contains(keys[3000:]).mean() < 0.01
    made.delete(keys[:1000])
    assert made.contains(keys[1000:3000]).all() and made.contains(keys[:1000]).mean() < 0.01
    assert CuckooFilter.load(made.dump()).contains(keys[1000:3000]).all()
    assert not CuckooFilter(16).insert(keys)


def test_index_takes_insertions_and_deletions(spark):
    docs = lambda rows: digests(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text")
    many = [(i, f"text {i % 700}") for i in range(1000)]
    index = DigestIndex(spark, 3).insert(docs(many)).insert(docs([(5000, "TEXT 5"), (5001, "new")]))
    live = {r.keep: r.copies for r in index.live().collect()}
    assert len(live) == 701 and live[5000] == 3 and live[5001] == 1 and live[999] == 2
    index = index.delete(docs([(5001, "new"), (6, "text 6"), (1, "never there")]))
    live = {r.keep: r.copies for r in index.live().collect()}
    assert len(live) == 700 and 5001 not in live and live[706] == 1


def test_copies(spark):
    rows = [(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, None), (5, ""), (6, "x"), (6, "x"), (None, "X"), (None, "y")]
    got = find_copies(spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, digest string")).collect()
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in got) == sorted(
        [("1", "2", 2, False), ("2", "2", 2, True), ("3", "3", 1, True), ("4", "5", 2, False), ("5", "5", 2, True),
         ("6", "6", 3, True), ("6", "6", 3, True), ("None", "6", 3, False), ("None", "None", 1, True)])
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
