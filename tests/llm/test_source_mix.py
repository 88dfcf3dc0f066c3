"""Source mixes: quotas, overlap, odd rows and reruns."""

from starloom.llm.source_mix import mix_sources, route, share_out

SCHEMA = "doc_id long, text string, source string, size string, pattern int"


def test_excess_is_shared_again_by_weight():
    assert share_out(60, [3, 1, 2], [12, 100, 100]) == [12.0, 16.0, 32.0]
    assert share_out(60, [1, 1], [10, 20]) == [10.0, 20.0]


def test_overlap_feeds_the_source_that_needs_it_before_repeating():
    given = route({("a",): 10, ("b",): 10, ("a", "b"): 10}, {"a": 20, "b": 10}, 2)
    assert given == {("a",): 10, ("b",): 10, ("a", "b"): 10}
    assert sum(route({("a",): 10, ("b",): 10}, {"a": 15, "b": 5}, 2).values()) == 20


def test_sources_come_near_their_targets(spark):
    rows = [(i, "w " * (i % 13), ["x", "y", None, "é"][min(i % 7, 3)], "clash", 0) for i in range(3000)]
    rows += [(5, "w " * 5, "x", "clash", 0)] * 2 + [(None, None, "x", None, 1), (None, "a b", None, None, 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and all(r.taken == r.copies * r.size and r.copies in (0, 1, 2) for r in got)
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in ("x", "y", None, "é")}
    order = ["x", "y", "é", None]
    targets = share_out(1.5 * sum(sizes.values()), [3, 1, 2, 3], [2 * sizes[s] for s in order])
    for source, target in zip(order, targets):
        mine = [r for r in got if abs(r.target - target) < 1e-6 and r.source_size == sizes[source]]
        assert abs(sum(r.taken for r in mine) - target) <= 40, source
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(5)).collect()))


def test_documents_of_several_sources_and_empty_tables(spark):
    docs = spark.createDataFrame([(i, "w w w", ["a"] if i % 2 else ["b", "a"]) for i in range(100)], "doc_id long, text string, source array<string>")
    assert sum(r.taken for r in mix_sources(docs, share=0.5).collect()) in range(147, 154)
    assert mix_sources(docs.limit(0)).count() == 0
