"""Find every window of a text whose content starts anywhere else in a corpus.

Tokens are words or bytes.  All windows of a text are far too many to shuffle, so they are
handled in *pieces*: neighbouring windows that share the least gram (a short run of tokens)
among those inside them.  Equal windows share that gram wherever they stand, and a passage
that repeats is cut into the same pieces in every text, apart from its two ends.  So

1. every text is cut into pieces, each named by its gram and by its whole content;
2. a gram met once clears its piece; a piece met twice repeats as a whole;
3. only pieces that share a gram but differ (the ends of repeats) are opened, and their
   windows are counted one by one.

Every step counts with partial aggregation or splits its input by hash, so a passage that a
third of all texts share costs one entry per batch, not one per text.  Results are keyed by
a text's content: equal texts, repeated rows and null ids need no special care.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.sequences import Words, inside, lists, mix, names_at, sliding_min, slices, window_names
from starloom.llm.staging import staged

KEY = ["text_key", "text_check"]
#: Windows that one task counts at a time.
WINDOWS_PER_BUCKET = 2_000_000
#: Windows around one gram that stay together; more are dealt to several buckets.
WINDOWS_PER_GRAM = 1 << 16
_PLACE = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` words or bytes; ``gram`` tokens (a power of two, less than half of it) place the pieces."""

    unit: str
    length: int
    gram: int

    def tokens(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Numbers for all tokens, and where each text's tokens begin and end."""
        if self.unit == "word":
            words = Words(texts)
            return words.names(), words.first
        return np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)])

    def pieces(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Each piece's text, gram, content, first window and number of windows."""
        tokens, first = self.tokens(texts)
        usable = inside(first, self.length, len(tokens))
        if not usable.any():
            return tuple(np.zeros(0, np.int64) for _ in range(5))
        grams = window_names(tokens, self.gram)
        # upper half: the gram's rank; lower half: its place, so that the first of equal grams wins
        ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
        least = sliding_min(ranked, self.length - self.gram + 1)
        edges = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (usable[1:] != usable[:-1]), True])
        start, end = edges[:-1], edges[1:]
        start, end = start[usable[start]], end[usable[start]]
        ends = np.stack([names_at(grams, self.gram, self.length, x) for x in (start, end - 1)])
        content = ends[0] * np.uint64(3) + ends[1] * np.uint64(5) + (end - start).astype(np.uint64)
        text = np.searchsorted(first, start, side="right") - 1
        gram = grams[least[start] & _PLACE]
        return text, gram.view(np.int64), content.view(np.int64), start - first[text], end - start


def keyed(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with a key of each text's content; null counts as empty."""
    filled = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumns({KEY[0]: F.xxhash64(filled), KEY[1]: F.hash(filled)})


def _cut(batches: Iterator[pa.RecordBatch], windows: Windows) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch, "text"):
            text, *columns = windows.pieces(texts)
            counts = np.bincount(text, minlength=len(texts))
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), *(lists(c, counts, k) for c, k in zip(columns, kinds))],
                [*KEY, "gram", "content", "start", "size"],
            )


def _packed(places: np.ndarray) -> bytes:
    """Places as steps from one to the next: neighbours are all alike, and compress to almost nothing."""
    return np.diff(places, prepend=0).astype(np.int32).tobytes()


def _unpacked(steps: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(steps, np.int32), dtype=np.int64)


def _open(batches: Iterator[pa.RecordBatch], windows: Windows, buckets: int) -> Iterator[pa.RecordBatch]:
    """The windows of the given pieces, by bucket; one entry per name, text and batch.

    Equal windows share their gram, which picks the bucket, so that a piece travels as one cell.
    Only around a crowded gram does the window's own name pick one of several buckets.
    """
    for batch in batches:
        for rows, texts in slices(batch, "text"):
            tokens, first = windows.tokens(texts)
            grams = window_names(tokens, windows.gram)
            pieces = [(t, *p.values()) for t, ps in enumerate(rows.column("pieces").to_pylist()) for p in ps]
            text, start, size, copies, gram, splits = np.array(pieces, np.int64).T
            at = np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())
            owner, weight = np.repeat(text, size), np.repeat(np.minimum(copies, 2), size)
            names = names_at(grams, windows.gram, windows.length, at + first[owner])
            # windows that meet within the batch are known to repeat: send one of them, as two
            order = np.argsort(names, kind="stable")
            lead = np.flatnonzero(np.r_[True, names[order][1:] != names[order][:-1]])
            total = np.add.reduceat(weight[order], lead)
            known = np.zeros(len(names), bool)
            known[order] = np.repeat(total > 1, np.diff(np.r_[lead, len(names)]))
            sent = np.zeros(len(names), bool)
            sent[order[lead]] = True
            split = names % np.repeat(splits, size).astype(np.uint64)
            bucket = (mix(np.repeat(gram, size).astype(np.uint64) + split) % np.uint64(buckets)).astype(np.int64)
            # the others repeat for certain: their places travel along without a name
            group = (owner * buckets + np.where(sent, bucket, owner % buckets)) * 2 + ~sent
            chosen = np.flatnonzero(sent | (known & (weight < 2)))
            chosen = chosen[np.argsort(group[chosen], kind="stable")]
            begins = np.flatnonzero(np.r_[True, np.diff(group[chosen]) != 0])
            ends = np.r_[begins[1:], len(chosen)]
            which = group[chosen[begins]]
            cells = [chosen[a:b] for a, b in zip(begins, ends)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(which // 2 % buckets, pa.int32()),
                    *(rows.column(k).take(pa.array(which // 2 // buckets)) for k in KEY),
                    pa.array([None if w % 2 else names[c].tobytes() for c, w in zip(cells, which)], pa.binary()),
                    pa.array([_packed(2 * at[c] + known[c]) for c in cells], pa.binary()),
                ],
                ["bucket", *KEY, "names", "at"],
            )


def _count(rows: pd.DataFrame) -> pd.DataFrame:
    """The windows of one bucket that repeat.

    Places are stored doubled, plus one where a window is already known to repeat.
    """
    at = [_unpacked(a) for a in rows["at"]]
    named = rows["names"].notna().to_numpy()
    names = np.frombuffer(b"".join(rows["names"][named]), np.uint64)
    known = np.concatenate([np.zeros(0, np.int64), *(a for a, n in zip(at, named) if n)]) % 2
    order = np.argsort(names, kind="stable")
    lead = np.flatnonzero(np.r_[True, names[order][1:] != names[order][:-1]][: len(names)])
    again = np.zeros(len(names), bool)
    if len(lead):
        total = np.add.reduceat(known[order] + 1, lead)
        again[order] = np.repeat(total > 1, np.diff(np.r_[lead, len(names)]))
    found, end = [], 0
    for places, has_names in zip(at, named):
        places = places // 2
        if has_names:
            end += len(places)
            places = places[again[end - len(places) : end]]
        found.append(_packed(places))
    out = rows[KEY].assign(at=found)
    return out[out["at"].map(len) > 0]


def repeated_windows(docs: DataFrame, text: str, windows: Windows) -> DataFrame:
    """Where repeated windows start, per distinct text that has any.

    Returns ``text_key`` and ``text_check`` (see ``keyed``), ``runs`` of neighbouring windows
    (first start, number) and ``at``, the packed starts of single ones.
    ``covered`` turns both into ranges of tokens.
    """
    spark = docs.sparkSession
    source = keyed(docs.select(F.col(text).alias("text")), "text").select(*KEY, "text")
    arrays = "gram array<bigint>, content array<bigint>, start array<int>, size array<int>"
    cut = staged(source.mapInArrow(lambda b: _cut(b, windows), f"text_key bigint, text_check int, {arrays}"), "pieces")
    pieces = cut.select(*KEY, F.explode(F.arrays_zip("gram", "content", "start", "size")).alias("p")).select(*KEY, "p.*")

    grams = pieces.groupBy("gram").agg(F.count("*").alias("met"), (F.min("content") != F.max("content")).alias("mixed"))
    grams = staged(grams.where("met > 1").select("gram", "mixed"), "grams")
    shared = staged(pieces.join(grams, "gram"), "shared")
    run = F.struct("start", "size")
    whole = shared.where("not mixed").select(*KEY, run.alias("run"))

    first = F.min(F.struct(*KEY, "start", "size"))
    variants = staged(shared.where("mixed").groupBy("gram", "content").agg(F.count("*").alias("copies"), first.alias("p")), "variants")
    copied = variants.where("copies > 1").select("gram", "content")
    whole = whole.unionByName(shared.where("mixed").join(copied, ["gram", "content"]).select(*KEY, run.alias("run")))

    crowded = variants.groupBy("gram").agg(F.ceil(F.sum("p.size") / WINDOWS_PER_GRAM).alias("crowd")).where("crowd > 1")
    dealt = variants.join(crowded, "gram", "left").select("p.*", "copies", "gram", F.coalesce("crowd", F.lit(1)).alias("splits"))
    opened = dealt.groupBy(*KEY).agg(F.collect_list(F.struct("start", "size", "copies", "gram", "splits")).alias("pieces"))
    total = variants.agg(F.sum("p.size")).first()[0] or 0
    buckets = int(total // WINDOWS_PER_BUCKET) + spark.sparkContext.defaultParallelism
    cells = source.join(opened, KEY).mapInArrow(
        lambda b: _open(b, windows, buckets), "bucket int, text_key bigint, text_check int, names binary, at binary"
    )
    single = cells.groupBy("bucket").applyInPandas(_count, "text_key bigint, text_check int, at binary")
    return (
        whole.unionByName(single, allowMissingColumns=True)
        .groupBy(*KEY)
        .agg(F.collect_set("run").alias("runs"), F.collect_list("at").alias("at"))
    )


def covered(runs: list[dict] | None, at: list[bytes] | None, length: int) -> list[tuple[int, int]]:
    """The tokens that repeated windows cover, as separate ascending ranges."""
    wide = np.array([(r["start"], r["start"] + r["size"] - 1) for r in runs or ()], np.int64).reshape(-1, 2)
    single = np.concatenate([np.zeros(0, np.int64), *map(_unpacked, at or ())])
    start, end = np.r_[wide[:, 0], single], np.r_[wide[:, 1], single] + length
    if not len(start):
        return []
    order = np.argsort(start, kind="stable")
    start, reach = start[order], np.maximum.accumulate(end[order])
    new = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]])
    return list(zip(start[new].tolist(), reach[np.r_[new[1:] - 1, len(reach) - 1]].tolist()))
