"""Every stage of the corpus pipeline on odd rows."""

import corpus_pipeline
from starloom.llm.staging import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=80):
    return " ".join(f"w{seed}x{i * (seed + 3) % 97}." for i in range(words))


def test_stages_on_odd_rows(spark):
    rows = [(i, prose(i % 30), None, "a" if i % 3 else None, None) for i in range(60)]
    rows += [(70, prose(1).upper(), "en", "b", 1), (71, prose(2) + " more", "en", "b", 1), (72, None, None, None, None), (73, "", None, None, 0)]
    rows += [(74, prose(50), "en", "b", 1)] * 2 + [(None, prose(51), "en", "b", 1)]
    docs, left = spark.createDataFrame(rows, SCHEMA), []
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0, name
        docs = staged(stage(spark, docs, ""), "test")
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
        if name != "pieces":
            assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    key = lambda x: (x is None, x)
    assert len(left[0]) == len(rows) - 2
    assert sorted(left[1], key=key) == [30, *range(32, 60), 70, 71, 74, None]
    assert sorted(left[2], key=key) == [30, *range(32, 60), 70, 74, None]
    assert set(left[3]) <= set(left[2]) and max(map(left[3].count, left[3])) <= 2
    assert len(left[4]) == len(left[3]) and docs.where("n_pieces > 0 and exact").count() == len(left[4])
