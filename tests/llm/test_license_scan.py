"""License notices in made-up documents."""

from starloom.llm.license_scan import TEMPLATES, scan_licenses


def test_coverage_and_spans(spark):
    mit = TEMPLATES["MIT text"]
    changed = mit.replace("free of charge, ", "").replace("sublicense", "rent").upper()
    texts = ["é " * 40 + "released under\nthe MIT license!", changed, None, "", "licensed under the sun", f"x {mit} y {mit}", mit[: len(mit) // 2], "Licensed under CC BY-NC 4.0."]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, license string")
    got = {}
    for r in scan_licenses(docs).collect():
        got.setdefault(r.doc_id, []).append(r)
    assert set(got) == {0, 1, 5, 7}
    assert [r.license for r in got[7]] == ["CC-BY-NC-4.0"]
    assert (got[0][0].license, got[0][0].coverage) == ("MIT", 1.0)
    assert texts[0].encode()[got[0][0].start : got[0][0].end] == b"released under\nthe MIT license"
    assert got[1][0].license == "MIT text" and 0.9 < got[1][0].coverage < 1
    assert sorted(r.start for r in got[5]) == [2, 5 + len(mit)]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_inserted_words_do_not_split_a_text(spark):
    words = TEMPLATES["MIT text"].split()
    header = "Page 2 of 9 - made-up manual, printed for this test only, all pages".split()
    texts = [" ".join([*words[:60], *header * n, *words[60:]]) for n in (1, 2)] + [" ".join([*words[:60], *header * 90, *words[60:]])]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect()}
    assert set(got) == {0, 1}
    assert all((r.license, r.coverage, r.start, r.end) == ("MIT text", 1.0, 0, len(texts[i]) - 1) for i, r in got.items())


def test_short_notices_name_one_license(spark):
    gnu = "This work is licensed under the GNU {}General Public License, version {}."
    notices = {
        gnu.format("", 3): ["GPL-3.0"],
        gnu.format("", 2): ["GPL-2.0"],
        gnu.format("Lesser ", 3): ["LGPL-3.0"],
        gnu.format("Affero ", 3): ["AGPL-3.0"],
        gnu.format("Unheard-of ", 3): [],
        **{f"Licensed under CC {k} 4.0.": [f"CC-{k}-4.0"] for k in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")},
        "Licensed under CC BY 4.0. Released under the MIT License.": ["CC-BY-4.0", "MIT"],
        "Licensed under the Apache License, Version 1.1.": [],
    }
    docs = spark.createDataFrame(list(enumerate(notices)), "doc_id int, text string")
    got = {i: [] for i in range(len(notices))}
    for r in scan_licenses(docs).orderBy("doc_id", "start").collect():
        got[r.doc_id].append(r.license)
    assert list(got.values()) == list(notices.values())


def test_whole_texts_are_told_apart(spark):
    texts = {k: t if isinstance(t, str) else " ".join(t) for k, t in TEMPLATES.items() if k.endswith(" text")}
    assert {f"{k} text" for k in ("MIT", "ISC", "MPL-2.0", "EPL-1.0", "Unlicense", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0")} <= set(texts)
    docs = spark.createDataFrame([(k, f"Some words before. {t}") for k, t in texts.items()], "doc_id string, text string")
    got = scan_licenses(docs).collect()
    assert sorted((r.doc_id, r.license, r.coverage) for r in got) == sorted((k, k, 1.0) for k in texts)
    half = texts["MIT text"].partition("THE SOFTWARE IS PROVIDED")[0]
    assert scan_licenses(spark.createDataFrame([("half", half)], docs.schema)).count() == 0
