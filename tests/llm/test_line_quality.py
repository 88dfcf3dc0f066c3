"""Quality figures against plain Python, and the line rules on short examples."""

import re
from collections import Counter

from starloom.llm.line_quality import judge

PROSE = "The mill stood by the river, and its wheel turned all night. Nobody knew who had built it."


def figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\r\x0b\x0c")]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit)


def test_figures_match_plain_python(spark):
    texts = [None, "", " \n", "one", "a b c", "a b c d a b c", "a a a a a", "x y z   q", "é # | <b>\n\n same\n same\n same \n", "a b c a b c x y z x y " * 40]
    texts += [PROSE * 9, "\n".join([PROSE, "€ 5", PROSE]), "😀 b c\x0bd\x0ce\r\nf😀 b c", "a b c " * 5000]
    docs = spark.createDataFrame([(i, t, 1, "clash") for i, t in enumerate(texts)], "id int, text string, n_words int, kept string")
    got = {r.id: r for r in judge(docs).collect()}
    for i, t in enumerate(texts):
        r = got[i]
        want = figures(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t
        assert r.base_failed == (want[0] < 50 or 2 * want[4] > want[0]) and not (r.base_failed and r.kept)


def test_line_rules(spark):
    bad = ["home | news | sport | about |", "BUY!! NOW!! THIS!! WEEK!!", "this*** is$$$ not%%% text###", "well well well well then, he said.", "Read more", "no mark in a line of a dozen words or more is not prose"]
    prose = "\n".join(" ".join(f"{w[0]}{i}{w[1:]}" for w in PROSE.split()) for i in range(9))
    docs = spark.createDataFrame([(0, prose + "\n" + "\n".join(bad)), (1, "\n".join(b + f" {i}" for i in range(20) for b in bad[:4]))], "id int, text string")
    got = {r.id: r for r in judge(docs).collect()}
    assert got[0].kept and got[0].clean_text == prose
    assert not got[1].kept and got[1].n_lost_words == got[1].n_words
    assert judge(docs.limit(0)).count() == 0


def test_stutter_weighs_against_the_length_of_the_line(spark):
    prose = [f"{w[0]}{i}{w[1:]}" for i in range(9) for w in PROSE.split()]
    texts = [" ".join([*prose[:70], "the the the the", *prose[70:]]), f"the the the the {PROSE}", "no no no no, never", "no no no no never, ever", f"{'so ' * 20000}it goes.", "an and an and an and, an ant an ant"]
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    got = {r.id: r for r in judge(docs).collect()}
    assert got[0].kept
    assert [i for i in got if got[i].clean_text == texts[i]] == [0, 1, 2, 5]
    assert all(got[i].n_lost_words == got[i].n_words for i in (3, 4))
