"""How likely each text is under a byte model and a word model learned from the same corpus.

The byte model is prediction by partial matching (``byte_contexts``).  What it says about a
byte depends on six bytes only, so a text needs no trie, just the prices of its windows:

1. texts are packed into chunks, and each chunk lists its distinct windows and words;
2. the lists are summed over the corpus, dealt by a hash of the window;
3. windows are dealt anew by their nearest three bytes, which keeps each branch of the trie
   whole, and priced;
4. prices and word counts go back to the chunks that asked for them, and texts are added up.

No task holds the trie, and nothing but its first three levels (at most 255 values for each
of three bytes) is sent to all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import byte_contexts as model
from starloom.llm.byte_contexts import END, ORDER, PAD, tally
from starloom.llm.sequences import Words, lists, slices
from starloom.llm.staging import staged

#: Bytes of text in a chunk; one longer text is a chunk by itself.  A sixteenth is worked on at once.
CHUNK = 1 << 24
#: Keys of words have this bit; windows, of six bytes, lie below it.
WORD = np.uint64(1 << 62)
#: Smallest letters for capitals, and white space for the marks between texts.
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + bytes([PAD, END]), bytes(range(97, 123)) + b"  ")


def _pack(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def _unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def _pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their steps, which compress well."""
    return _pack(np.diff(keys, prepend=np.uint64(0)))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpack(data, np.uint64), dtype=np.uint64)


def _by_bucket(keys: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of the keys of each bucket, in the order of the keys."""
    bucket = ((keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)) % np.uint64(buckets)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(edges)):
        yield int(b), order[edges[b] : edges[b + 1]]


def _words(data: bytes, stride: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of the words of packed texts, A-Z as small letters, and where each starts."""
    start = 0
    while start < len(data):
        stop = min(start + stride, len(data))
        while stop < len(data) and _PLAIN[data[stop]] not in b" \t\n\v\f\r":
            stop += 1
        words = Words([data[start:stop].translate(_PLAIN)])
        yield words.names() >> np.uint64(2) | WORD, words.starts + start
        start = stop


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(keys)
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.diff(np.append(first, len(keys)))


def _chunk_lists(data: bytes, sizes: np.ndarray, learned: np.ndarray, stride: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct windows and words of packed texts, and how often each occurs in learned ones."""
    marks = np.repeat(learned, sizes)
    array, one = np.frombuffer(data, np.uint8), np.uint64(1)
    found = []
    for start in range(0, len(array) - ORDER, stride):
        part = array[start : start + stride + ORDER]
        keys, counts = _distinct(model.windows(part) << one | marks[start + ORDER : start + len(part)])
        real = keys >> one & np.uint64(255) != PAD
        found.append((keys[real], counts[real]))
    for keys, at in _words(data, stride):
        found.append(_distinct(keys << one | marks[at]))
    keys, counts = (np.concatenate(x) for x in zip(*found))
    return tally(keys >> one, np.where(keys & one, counts, 0).astype(np.int64))


def _cut(batches: Iterator[pa.RecordBatch], schema: pa.Schema, buckets: int, chunk: int) -> Iterator[pa.RecordBatch]:
    from pyspark import TaskContext

    number = TaskContext.get().partitionId() << 32
    ids: list[pa.Array] = []
    learned: list[np.ndarray] = []
    texts: list[bytes] = []

    def close() -> pa.RecordBatch:
        nonlocal number
        sizes = np.array([len(t) + ORDER + 1 for t in texts], np.int64)
        data = b"".join(b for t in texts for b in (bytes([PAD]) * ORDER, t, bytes([END])))
        marks = np.concatenate(learned)
        texts.clear()
        keys, counts = _chunk_lists(data, sizes, marks, max(chunk >> 4, 1))
        parts = [{"bucket": b, "keys": _pack_keys(keys[at]), "counts": _pack(counts[at])} for b, at in _by_bucket(keys, buckets)]
        id_values = pa.concat_arrays(ids)
        row = [
            pa.array([number], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(id_values)], pa.int32()), id_values),
            lists(marks, np.array([len(marks)]), pa.bool_()), lists(sizes, np.array([len(sizes)]), pa.int64()),
            pa.array([zstandard.ZstdCompressor(level=1).compress(data)], pa.binary()), pa.array([parts], schema.field("parts").type),
        ]
        number += 1
        ids.clear(), learned.clear()
        return pa.RecordBatch.from_arrays(row, schema=schema)

    held = 0
    few = (batch.slice(i, 256) for batch in batches for i in range(0, len(batch), 256))
    for batch in few:
        for rows, some in slices(batch, "text", min(chunk, 1 << 18)):
            ids.append(rows.column("id"))
            learned.append(np.array(rows.column("learn").to_pylist(), bool))
            texts += some
            held += sum(map(len, some))
            if held >= chunk:
                yield close()
                held = 0
    if texts:
        yield close()


def _runs(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[tuple[int, Iterator[dict]]]:
    """Rows that come sorted by a column, a group at a time; read each group to its end."""
    from itertools import groupby

    rows = (row for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())
    yield from groupby(rows, key=lambda row: row[column])


def _sum_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for bucket, rows in _runs(batches, "bucket"):
        keys, counts = [], []
        for row in rows:
            keys.append(_unpack_keys(row["keys"]))
            counts.append(_unpack(row["counts"], np.int64))
            if len(keys) > 1 and sum(map(len, keys[1:])) > max(len(keys[0]), 1 << 20):
                keys, counts = ([x] for x in tally(np.concatenate(keys), np.concatenate(counts)))
        total, n = tally(np.concatenate(keys), np.concatenate(counts))
        words = n[total >= WORD]
        yield pa.RecordBatch.from_pydict({
            "bucket": pa.array([bucket], pa.int32()), "keys": [_pack_keys(total)], "counts": [_pack(n)],
            "tokens": [int(words.sum())], "types": [int((words > 0).sum())],
        })


def _spread_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys, counts = _unpack_keys(row["keys"]), _unpack(row["counts"], np.int64)
            window = keys < WORD
            turned, counts = model.turned(keys[window]), counts[window]
            for i in range(0, len(turned), 1 << 17):
                some = turned[i : i + (1 << 17)]
                yield pa.RecordBatch.from_pydict({
                    "near": (some >> np.uint64(24)).astype(np.int32), "pair": model.at_order(some, 2).astype(np.int32),
                    "window": some.astype(np.int64), "n": counts[i : i + (1 << 17)],
                })


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            keys = _unpack_keys(row["keys"])
            word = keys >= WORD
            values = _unpack(row["counts"], np.int64)[word].astype(float)
            yield _priced(row["bucket"], -1, keys[word], values)


def _priced(bucket: int, chunk: int, keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "bucket": pa.array([bucket], pa.int32()), "chunk": [chunk], "keys": [_pack_keys(keys)], "prices": [_pack(values)],
    })


def _price(batches: Iterator[pa.RecordBatch], below: tuple[np.ndarray, np.ndarray], buckets: int) -> Iterator[pa.RecordBatch]:
    """Price windows that come sorted by their nearest three bytes, some whole branches at a time."""
    short = model.levels(*below, range(3), [])
    held: list[tuple[np.ndarray, ...]] = []

    def price(near: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
        trie = model.levels(keys, counts, range(3, ORDER + 1), short)
        chances = model.log_chances(keys, trie).astype(np.float32).astype(float)
        keys = model.turned(keys)
        order = np.argsort(keys)
        keys, chances = keys[order], chances[order]
        for bucket, at in _by_bucket(keys, buckets):
            yield _priced(bucket, -1, keys[at], chances[at])

    for batch in batches:
        held.append((batch.column("near").to_numpy(), batch.column("window").to_numpy().astype(np.uint64), batch.column("n").to_numpy()))
        if sum(len(h[0]) for h in held) > 1 << 19 and held[-1][0][0] != held[-1][0][-1]:
            near, keys, counts = (np.concatenate(x) for x in zip(*held))
            whole = np.searchsorted(near, near[-1])  # the last branch may go on
            yield from price(near[:whole], keys[:whole], counts[:whole])
            held = [(near[whole:], keys[whole:], counts[whole:])]
    if held:
        yield from price(*(np.concatenate(x) for x in zip(*held)))


def _answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up what each chunk asks for; the prices of a bucket come before its questions."""
    for _, rows in _runs(batches, "bucket"):
        known: list[tuple[np.ndarray, np.ndarray]] = []
        keys = None
        for row in rows:
            asked = _unpack_keys(row["keys"])
            if row["chunk"] < 0:
                known.append((asked, _unpack(row["prices"], float)))
                continue
            if keys is None:
                keys, prices = (np.concatenate(x) for x in zip(*known))
                order = np.argsort(keys)
                keys, prices = keys[order], prices[order]
            yield pa.RecordBatch.from_pydict({
                "chunk": [row["chunk"]], "keys": [row["keys"]], "prices": [_pack(prices[np.searchsorted(keys, asked)])],
            })


class _Prices:
    """Prices of a chunk's windows by a hash of the window; those that clash are searched for."""

    BITS = 22

    def __init__(self, keys: np.ndarray, prices: np.ndarray):
        self.keys, self.prices = keys, prices
        slot = self._slot(keys)
        self.table = np.zeros(1 << self.BITS, np.float32)
        self.table[slot] = prices
        self.table[np.bincount(slot, minlength=1 << self.BITS) > 1] = np.nan

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.BITS)).view(np.int64)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        found = self.table[self._slot(keys)]
        clash = np.flatnonzero(np.isnan(found))
        found[clash] = self.prices[np.minimum(np.searchsorted(self.keys, keys[clash]), len(self.keys) - 1)]
        return found


def _score(batches: Iterator[pa.RecordBatch], schema: pa.Schema, stride: int, tokens: int, types: int, ends: int) -> Iterator[pa.RecordBatch]:
    for _, rows in _runs(batches, "chunk"):
        known = []
        for row in rows:
            if row["text"] is None:
                known.append((_unpack_keys(row["keys"]), _unpack(row["prices"], float)))
                continue
            keys, prices = (np.concatenate(x) for x in zip(*known))
            order = np.argsort(keys)
            keys, prices = keys[order], prices[order]
            first_word = np.searchsorted(keys, WORD)
            windows, words = _Prices(keys[:first_word], prices[:first_word]), keys[first_word:]
            counts = prices[first_word:]
            data = zstandard.ZstdDecompressor().decompress(row["text"])
            array, starts = np.frombuffer(data, np.uint8), np.cumsum([0, *row["sizes"]])
            n = len(row["sizes"])
            score, base, n_tokens, n_known = np.zeros(n), np.zeros(n), np.ones(n, np.int64), np.full(n, int(ends > 0))
            for at in range(0, len(array) - ORDER, stride):
                part = array[at : at + stride + ORDER]
                each = windows[model.windows(part)].astype(float)
                each[part[ORDER:] == PAD] = 0
                lo, hi = at + ORDER, at + len(part)  # the bytes priced here
                docs = np.arange(np.searchsorted(starts, lo, "right") - 1, np.searchsorted(starts, hi))
                score[docs] += np.add.reduceat(each, np.maximum(starts[docs] - lo, 0))
            scale = np.log10(tokens + 0.5 * (types + 1))
            base += np.log10(ends + 0.5) - scale
            for asked, at in _words(data, stride):
                if len(asked):
                    count = counts[np.searchsorted(words, asked)]
                    doc = np.searchsorted(starts, at, "right") - 1
                    base += np.bincount(doc, np.log10(count + 0.5) - scale, n)
                    n_tokens += np.bincount(doc, minlength=n)
                    n_known += np.bincount(doc[count > 0], minlength=n)
            out = [row["ids"], [not x for x in row["learn"]], n_tokens, n_known, np.full(n, tokens), base, score]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(out, schema)], schema=schema)


def score_likelihood(docs: DataFrame, learn: Callable[[Column], Column] | None = None, text: str = "text",
                     id_column: str = "doc_id", chunk_bytes: int = CHUNK) -> DataFrame:
    """The log10 probability of every text, by bytes and by single words.

    ``learn`` tells from the id whether the models learn from a row (all rows by default; where
    it gives null, they do).  All texts are scored.  Returns one row per input row:

    * the id and ``held_out``, true for rows that the models did not learn from;
    * ``n_tokens``, words and one end, and ``n_known``, those that occur in learned texts;
    * ``train_tokens``, all tokens of learned texts;
    * ``base_score``, by word frequency with half a count added to each word and one unknown;
    * ``score``, by the byte model, over all bytes of the text and its end.

    A null text is an empty one: its end alone is scored.  Repeated rows each count and each
    get a row.  With nothing to learn from, all bytes are as likely as each other.  Other
    columns are not read.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    learned = F.coalesce(learn(F.col(id_column)), F.lit(True)) if learn else F.lit(True)
    source = docs.select(F.col(id_column).alias("id"), learned.alias("learn"), F.col(text).cast("string").alias("text"))
    size = source.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(min(4096, max(4, size >> 26)))

    id_type = source.schema["id"].dataType.simpleString()
    part = "array<struct<bucket int, keys binary, counts binary>>"
    chunk_type = f"chunk bigint, ids array<{id_type}>, learn array<boolean>, sizes array<bigint>, text binary, parts {part}"
    arrow = _arrow(spark, chunk_type)
    chunks = staged(source.mapInArrow(lambda b: _cut(b, arrow, buckets, chunk_bytes), chunk_type), "text-chunks")

    asked = chunks.select("chunk", F.explode("parts").alias("part")).select("part.bucket", "chunk", "part.keys", "part.counts")
    dealt = asked.drop("chunk").repartition("bucket").sortWithinPartitions("bucket")
    totals = staged(dealt.mapInArrow(_sum_buckets, "bucket int, keys binary, counts binary, tokens bigint, types bigint"), "window-counts")
    tokens, types = totals.agg(F.sum("tokens"), F.sum("types")).first()
    ends = chunks.agg(F.sum(F.size(F.filter("learn", lambda x: x)))).first()[0] or 0
    tokens, types = (tokens or 0) + ends, (types or 0) + int(ends > 0)

    spread = totals.select("keys", "counts").mapInArrow(_spread_windows, "near int, pair int, window bigint, n bigint")
    short = spread.groupBy("pair").agg(F.sum("n").alias("n")).where("n > 0").toArrow()
    pairs = short.column("pair").to_numpy().astype(np.uint64)
    # A cut window with its missing bytes at zero: the shorter orders are read off the same places.
    cut = pairs >> np.uint64(8) << np.uint64(32) | pairs & np.uint64(255)
    below = spark.sparkContext.broadcast((cut, short.column("n").to_numpy()))
    branches = spread.select("near", "window", "n").repartition("near").sortWithinPartitions("near")
    priced = "bucket int, chunk bigint, keys binary, prices binary"
    prices = branches.mapInArrow(lambda b: _price(b, below.value, buckets), priced)
    counted = totals.select("bucket", "keys", "counts").mapInArrow(_word_counts, priced)

    questions = asked.select("bucket", "chunk", "keys", F.lit(None).cast("binary").alias("prices"))
    together = prices.union(counted).union(questions).repartition("bucket").sortWithinPartitions("bucket", "chunk")
    answers = together.mapInArrow(_answer, "chunk bigint, keys binary, prices binary")
    texts = chunks.select("chunk", "ids", "learn", "sizes", "text")
    ready = answers.unionByName(texts, allowMissingColumns=True).repartition("chunk").sortWithinPartitions("chunk", F.col("text").isNotNull())
    result = (
        f"`{id_column}` {id_type}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    )
    out = _arrow(spark, result)
    return ready.mapInArrow(lambda b: _score(b, out, max(chunk_bytes >> 4, 1), tokens, types, ends), result)


def _arrow(spark: SparkSession, schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(spark.createDataFrame([], schema).schema)


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Score all documents with models learned from four fifths of them."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return score_likelihood(documents, lambda doc_id: F.crc32(doc_id.cast("string")) % 5 != 1)
