"""Find license texts and notices in documents, with how much of each is there and where.

Templates are cut into runs of words, and their hashes go into an inverted index small enough
for every task.  Where a document meets the index, the stretches it shares with a template are
chained in order, whatever stands between them, and the changed parts are aligned word by word.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator, Mapping
from importlib.resources import files

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sequences import Words, slices, window_names

_CREATIVE = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_GNU = {"GPL": "GNU General Public License", "LGPL": "GNU Lesser General Public License", "AGPL": "GNU Affero General Public License"}
_GNU_VERSIONS = [("GPL", "2"), ("GPL", "3"), ("LGPL", "2.1"), ("LGPL", "3"), ("AGPL", "3")]


def _spdx(family: str, version: str) -> str:
    return f"{family}-{version if '.' in version else version + '.0'}"


#: Words that only one of several nearly equal texts has.
_TELLING = {
    "AGPL-3.0": "refers to version 3 of the GNU Affero General Public License",
    "GPL-3.0": "refers to version 3 of the GNU General Public License",
    "CC-BY-4.0": "Creative Commons Attribution 4.0 International Public License",
    "CC-BY-SA-4.0": "Creative Commons Attribution-ShareAlike 4.0 International Public License",
}


def _texts() -> dict[str, str | tuple[str, ...]]:
    """The whole license texts in the folder ``licenses``, split around their telling words."""
    found = {}
    for file in sorted(files("starloom.llm").joinpath("licenses").iterdir(), key=lambda f: f.name):
        name, text = file.name.removesuffix(".txt"), " ".join(file.read_text("utf-8").split())
        found[f"{name} text"] = text.partition(_TELLING[name]) if name in _TELLING else text
    return found


#: Standard notices and whole license texts, by SPDX identifier.
#: Of a notice in several parts, every second one names the license and must stand word for word.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the", "Apache License, Version 2.0"),
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License."
    ),
    "MIT": ("Released under the", "MIT License"),
    **{_spdx(f, v): ("This work is licensed under the", f"{_GNU[f]}, version {v}") for f, v in _GNU_VERSIONS},
    **{
        f"{_spdx(f, v)} notice": (
            "This program is free software: you can redistribute it and/or modify it under the terms of the",
            _GNU[f],
            "as published by the Free Software Foundation, either",
            f"version {v} of the License",
            "or (at your option) any later version.",
        )
        for f, v in _GNU_VERSIONS
    },
    **_texts(),
    **{f"CC-{k}-4.0": ("Licensed under", f"CC {k} 4.0") for k in _CREATIVE},
    **{f"CC-{k}-4.0 name": ("Licensed under the", f"Creative Commons {v} 4.0 International", "License") for k, v in _CREATIVE.items()},
}

GRAM, SLACK = 3, 6
#: Lower-cases A-Z and turns ASCII punctuation into spaces, byte for byte, so positions stay.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def _words(text: str) -> np.ndarray:
    return Words([text.encode().translate(_PLAIN)]).names()


def holds(words: np.ndarray, part: np.ndarray) -> bool:
    """Whether ``part`` stands in ``words`` without a change."""
    return len(part) <= len(words) and bool((sliding_window_view(words, len(part)) == part).all(axis=1).any())


class Index:
    """Word runs of the templates: which template has them, and where."""

    def __init__(self, templates: Mapping[str, str | tuple[str, ...]]):
        parts = [[t] if isinstance(t, str) else t for t in templates.values()]
        self.names = list(templates)
        self.words = [_words(" ".join(p)) for p in parts]
        self.required = [[_words(x) for x in p[1::2]] for p in parts]
        runs = [window_names(w, GRAM) for w in self.words]
        grams = np.concatenate([np.zeros(0, np.uint64), *runs])
        order = np.argsort(grams, kind="stable")
        self.grams = grams[order]
        self.template = np.repeat(np.arange(len(runs)), [len(r) for r in runs])[order]
        self.place = np.concatenate([np.zeros(0, np.int64), *(np.arange(len(r)) for r in runs)])[order]

    def meet(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Every meeting of a text's runs with the templates: place in ``grams``, template, place there."""
        low = np.searchsorted(self.grams, grams)
        at = np.flatnonzero(self.grams[np.minimum(low, len(self.grams) - 1)] == grams) if len(self.grams) else low[:0]
        low, counts = low[at], np.searchsorted(self.grams, grams[at], "right") - low[at]
        entry = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        return np.repeat(at, counts), self.template[entry], self.place[entry]


def common(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Most words that ``a`` and ``b`` have in the same order, and how many words of ``b`` that takes."""
    best = np.zeros(len(b) + 1, np.int64)
    for word in a if len(b) else ():
        best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + (b == word)))
    return int(best[-1]), int(best.argmax())


def chains(at: np.ndarray, place: np.ndarray, size: int) -> Iterator[list[tuple[int, int, int]]]:
    """Equal stretches (place in the text, in the template, words) that follow each other in both.

    About as many words as the template has (``size``) may be inserted between two stretches;
    each 20 of them weigh as much as a matched word, so copies are not mixed.
    """
    order = np.lexsort((at, at - place))
    at, place = at[order], place[order]
    new = np.flatnonzero((np.diff(at - place, prepend=-(1 << 40)) != 0) | (np.diff(at, prepend=-9) != 1))
    length = np.diff(new, append=len(at)) + GRAM - 1
    order = np.lexsort((place[new], at[new]))
    at, place, length = at[new][order], place[new][order], length[order]
    reach, score, back = SLACK + size, length.astype(float), np.full(len(at), -1)
    for i, low in enumerate(np.searchsorted(at, at - reach - size)):
        a, p, n = at[low:i], place[low:i], length[low:i]
        shared = np.maximum(np.maximum(a + n - at[i], p + n - place[i]), 0)
        fits = (a < at[i]) & (p < place[i]) & (shared < length[i]) & (at[i] - a - n <= reach)
        value = np.where(fits, score[low:i] - shared - np.abs(at[i] - a - place[i] + p) / 20, 0)
        if len(value) and value.max() > 0:
            back[i] = low + value.argmax()
            score[i] += value.max()
    used = np.zeros(len(at), bool)
    for i in np.argsort(-score, kind="stable"):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append((int(at[i]), int(place[i]), int(length[i])))
            i = back[i]
        if chain:
            yield chain[::-1]


def align(template: np.ndarray, words: np.ndarray, chain: list[tuple[int, int, int]]) -> tuple[int, int, int]:
    """Template words found in order along a chain, with the changed parts between, and the first and last place."""
    start, begin, _ = chain[0]
    count, reached = common(template[:begin][::-1], words[max(0, start - begin - SLACK) : start][::-1])
    first, w, t = start - reached, start, begin
    for at, place, length in chain:
        skip = max(0, w - at, t - place)
        if skip < length:
            count += common(template[t : place + skip], words[w : at + skip])[0] + length - skip
            w, t = at + length, place + length
    more, reached = common(template[t:], words[w : w + len(template) - t + SLACK])
    return count + more, first, w + reached - 1


def _best(found: list[tuple]) -> list[tuple]:
    """The best match (text, license, words, coverage, start, end) of each span: most words found, less those missing.

    Two matches are of one span if the middle of one lies in the other.
    """
    kept: list[tuple] = []  # (text, start, end, match), in order
    for match in sorted(set(found), key=lambda f: (f[2] / f[3] - 2 * f[2], f)):
        text, start, end = match[0], *match[4:]
        at = bisect(kept, (text, start))
        near = [k for k in kept[max(at - 1, 0) : at + 1] if k[0] == text]
        if not any(a <= (start + end) / 2 <= b or start <= (a + b) / 2 <= end for _, a, b, _ in near):
            kept.insert(at, (text, start, end, match))
    return [k[-1] for k in kept]


def _matches(index: Index, names: np.ndarray, first: np.ndarray, least: float) -> Iterator[tuple[int, int, int, int, int]]:
    """Text, template, matched words, first and last word of each place that has enough of a template."""
    at, template, place = index.meet(window_names(names, GRAM))
    text = np.searchsorted(first, at, side="right") - 1
    within = at + GRAM <= first[text + 1]
    pair = (text * len(index.names) + template)[within]
    order = np.argsort(pair, kind="stable")
    at, place, pair = at[within][order], place[within][order], pair[order]
    edges = np.flatnonzero(np.diff(pair, prepend=-1, append=-1)) if len(pair) else []
    for low, high in zip(edges, edges[1:]):
        text, template = divmod(int(pair[low]), len(index.names))
        wanted = index.words[template]
        few = len(wanted) // 8  # with most words in order, many more runs are whole
        if high - low < few or len(np.unique(place[low:high])) < few:
            continue
        own = names[first[text] : first[text + 1]]
        for chain in chains(at[low:high] - first[text], place[low:high], len(wanted)):
            if sum(c[2] for c in chain) >= few:
                count, begin, end = align(wanted, own, chain)
                if count >= least * len(wanted) and all(holds(own[begin : end + 1], r) for r in index.required[template]):
                    yield text, template, count, int(first[text]) + begin, int(first[text]) + end


def _scan(batches: Iterator[pa.RecordBatch], index: Index, least: float) -> Iterator[pa.RecordBatch]:
    kinds = [("license", pa.string()), ("matched_words", pa.int64()), ("coverage", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]
    for batch in batches:
        for rows, texts in slices(batch, "text"):
            words, found = Words([t.translate(_PLAIN) for t in texts]), []
            begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
            for text, template, count, a, b in _matches(index, words.names(), words.first, least):
                span = int(words.starts[a] - begins[text]), int(words.ends[b] - begins[text])
                found.append((text, index.names[template], count, count / len(index.words[template]), *span))
            found = _best(found)
            owners = rows.column("id").take(pa.array([f[0] for f in found], pa.int64()))
            columns = [pa.array([f[i + 1] for f in found], k) for i, (_, k) in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([owners, *columns], ["id", *(n for n, _ in kinds)])


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, str | tuple[str, ...]] = TEMPLATES, least: float = 0.8) -> DataFrame:
    """License texts found in documents, ignoring case and ASCII punctuation.

    Returns one row for each place where at least ``least`` of a template's words stand in order:
    the id, ``license``, ``matched_words``, ``coverage`` and the matched byte range ``start`` to
    ``end`` of the UTF-8 text.  Of several matches of one span, the best is kept.  Templates need three words
    or more; of one given in parts, every second part must stand word for word.

    Null and empty texts match nothing.  Repeated rows are reported each; null ids are kept.
    Other columns are not read.  An empty table gives an empty result.
    """
    index = docs.sparkSession.sparkContext.broadcast(Index(templates))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    schema = f"id {kind}, license string, matched_words bigint, coverage double, start bigint, end bigint"
    return source.mapInArrow(lambda b: _scan(b, index.value, least), schema).withColumnRenamed("id", id_col)


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """License notices in the documents, with coverage and position."""
    return scan_licenses(spark.read.parquet(f"{root}/documents.parquet"))
