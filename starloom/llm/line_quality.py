"""Quality rules that clean lines first and judge a document by what is left.

Each line is checked for missing punctuation, navigation and boilerplate.  Lines that fail
are removed, and a document that loses too many of its words this way is rejected.  All
rules are SQL expressions over one row, so nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"\x20\x09-\x0D"
WORD = rf"[^{SPACE}]+"
SYMBOLS = r"[#*$%&|<>]"
#: One word four times in a row or more.  Possessive, so that long runs need no deep stack.
STUTTER = rf"(?<![^{SPACE}])([^{SPACE}]++)(?:[{SPACE}]++\1(?![^{SPACE}])){{3,}}+"

#: Phrases of page furniture; a short line that has one is not prose.
FURNITURE = r"(?i)\b(cookie policy|enable javascript|sign in|log in|subscribe now|click here|read more|skip to content|terms of use|lorem ipsum)\b"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def _after(items: Column, n: int) -> Column:
    return F.slice(items, F.lit(n + 1), F.greatest(F.size(items) - n, F.lit(0)))


def repeated_words(words: Column) -> Column:
    """Words covered by a three-word window that is found twice or more.

    Windows are sorted by hash, so equal ones become neighbours; that stays fast for long texts.
    """

    def covered(hashes: Column) -> Column:
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(s: Column) -> Column:
            pairs = F.zip_with(s, _after(s, 1), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
            return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

        def total(at: Column) -> Column:
            steps = F.zip_with(at, _after(at, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
            return F.aggregate(steps, F.lit(0), lambda x, y: x + y)

        return let(let(ordered, places), total)

    def counted(w: Column) -> Column:
        pairs = F.zip_with(w, _after(w, 1), lambda a, b: F.xxhash64(a, b))
        triples = F.zip_with(pairs, _after(w, 2), lambda p, c: F.xxhash64(p, c))
        hashes = F.slice(triples, F.lit(1), F.size(w) - 2)
        return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))

    return let(words, lambda w: F.when(F.size(w) < 4, F.lit(0)).otherwise(counted(w))).cast("long")


def good_line(line: Column) -> Column:
    """Whether a line reads as prose.

    It fails as unpunctuated (twelve words or more without a punctuation mark), as navigation
    (a tenth of its words are bare separators, or it is short and holds page furniture) or as
    boilerplate (a third of its words end in symbols or in repeated exclamation marks, or a third
    stand in runs of one word four times or more).
    """
    n = _count(line, WORD)
    unpunctuated = (n >= 12) & ~line.rlike(r"\p{P}")
    bars = _count(line, rf"(?<![^{SPACE}])[|>»•·/]+(?![^{SPACE}])")
    navigation = (10 * bars >= n) & (bars > 1) | (n < 12) & line.rlike(FURNITURE)
    noise = _count(line, rf"(?:[#*$%&<>~^=_]{{2,}}|!!+)(?![^{SPACE}])")
    stutter = line.rlike(STUTTER) & (3 * (n - _count(F.regexp_replace(line, STUTTER, ""), WORD)) >= n)
    return ~(unpunctuated | navigation | (3 * noise >= n) | stutter)


def judge(docs: DataFrame, text_col: str = "text", most_lost: float = 0.5, least_words: int = 50) -> DataFrame:
    """Add the quality figures, the cleaned text and the verdict to each document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one), ``n_repeat_words``, ``base_failed`` (fewer than ``least_words`` words, or
    more than half of them in repeated three-word windows), ``clean_text`` (the lines that
    pass ``good_line`` and the blank ones), ``n_lost_words`` and ``kept``.

    Null counts as an empty text; it has no words and is rejected.  Repeated rows are judged
    alike.  All other columns stay; ones named like an added column are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_words = _count(text, WORD)
    lines = F.split(text, "\n")
    worded = F.filter(lines, lambda x: x.rlike(WORD))
    clean = F.array_join(F.filter(lines, lambda x: ~x.rlike(WORD) | good_line(x)), "\n")
    figures = docs.withColumns(
        {
            "n_words": n_words,
            "word_chars": F.length(text).cast("long") - _count(text, f"[{SPACE}]"),
            "n_symbols": _count(text, SYMBOLS),
            "n_dup_lines": let(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(words_of(text)),
            "clean_text": clean,
        }
    )
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    figures = figures.withColumns({"base_failed": failed, "n_lost_words": F.col("n_words") - _count(F.col("clean_text"), WORD)})
    return figures.withColumn("kept", ~F.col("base_failed") & (F.col("n_lost_words") <= most_lost * F.col("n_words")))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with their quality figures and whether the line rules keep them."""
    judged = judge(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"))
    figures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words"]
    return judged.select("doc_id", *figures)
