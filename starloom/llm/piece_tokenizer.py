"""Encode and decode texts with the pieces of a SentencePiece model.

Encoding picks the split of a text whose pieces have the highest total log score (unigram
Viterbi).  Pieces lie in a double-array trie of UTF-8 bytes, so following a text is two array
reads per byte, and numpy follows many words at once.  Spaces become the marker U+2581, a
character without a piece falls back to its bytes, and decoding undoes both.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sequences import lists, texts_of

MARKER = "▁".encode()
NORMAL, USER_DEFINED, BYTE = 1, 4, 6
UNIGRAM = 1
#: Words longer than this are split one at a time; shorter ones together.
LONG = 48
CACHED_WORDS = 600_000


class Trie:
    """A double array: child = base[node] + byte, if check[child] is the node."""

    def __init__(self, pieces: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        ends = {}
        for piece, number in pieces.items():
            node = 0
            for byte in piece:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                node = children[node][byte]
            ends[node] = number
        size = 8 * len(children) + 1024
        self.base, self.check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        self.piece = np.full(size, -1, np.int32)
        taken = bytearray(size)
        taken[0] = 1
        place, free, tail = {0: 0}, 1, 1
        for node, next_ in enumerate(children):
            at = place[node]
            self.piece[at] = ends.get(node, -1)
            if not next_:
                continue
            codes = sorted(next_)
            if len(codes) == 1:  # only children fill the gaps
                while taken[free] or free < codes[0]:
                    free += 1
                base = free - codes[0]
            else:
                base = tail
                while any(taken[base + c] for c in codes):
                    base += 1
                tail = base if base - tail > 64 else tail
            self.base[at] = base
            for c in codes:
                taken[base + c] = 1
                self.check[base + c] = at
                place[next_[c]] = base + c


class PieceModel:
    """The pieces, scores and flags of a model file."""

    def __init__(self, raw: bytes):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto.FromString(raw)
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.escape_whitespaces:
            raise ValueError("only models that leave the text as it is are supported")
        self.prefix = spec.add_dummy_prefix
        self.pieces = [p.piece.encode() for p in model.pieces]
        kinds = np.array([p.type for p in model.pieces])
        self.scores = np.array([p.score for p in model.pieces], np.float64)
        usable = np.flatnonzero((kinds == NORMAL) | (kinds == USER_DEFINED))
        if model.trainer_spec.model_type != UNIGRAM:
            # merge models store ranks; by Zipf's law a piece's frequency falls with its rank
            rank = np.argsort(np.argsort(-self.scores[usable], kind="stable"), kind="stable")
            self.scores[usable] = -np.log(rank + 10.0)
        self.unknown = self.scores[usable].min() - 10
        self.trie = Trie({self.pieces[i]: int(i) for i in usable})
        self.bytes = np.zeros(256, np.int32)
        for i in np.flatnonzero(kinds == BYTE):
            self.bytes[int(self.pieces[i][3:5], 16)] = i
            self.pieces[i] = bytes([int(self.pieces[i][3:5], 16)])
        if any(MARKER in p.lstrip(MARKER) for p in map(self.pieces.__getitem__, usable)):
            raise ValueError("pieces that go on after a space are not supported")
        # a line break that no piece holds always stands alone
        alone = not any(b"\n" in self.pieces[i] for i in usable)
        self.chunk = re.compile(rb"\n| *[^ \n]+| +" if alone else rb" *[^ ]+| +")


def decode(model: PieceModel, ids: list[int]) -> bytes:
    """The text that pieces stand for."""
    if ids and min(ids) < 0:
        raise IndexError(f"no piece has the id {min(ids)}")
    text = b"".join(map(model.pieces.__getitem__, ids)).replace(MARKER, b" ")
    return text[1:] if model.prefix else text


class Encoder:
    """Splits texts into pieces, remembering the words it has met."""

    def __init__(self, model: PieceModel):
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.starts, self.flat = np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _one(self, word: bytes) -> list[int]:
        """Viterbi over one word."""
        m, trie = self.model, self.model.trie
        best, back = [0.0] + [-np.inf] * len(word), [(0, 0)] * (len(word) + 1)
        for i in range(len(word)):
            if best[i] == -np.inf:
                continue
            node = 0
            for j in range(i, len(word)):
                child = trie.base[node] + word[j]
                if trie.check[child] != node:
                    break
                node = child
                piece = trie.piece[node]
                if piece >= 0 and best[i] + m.scores[piece] > best[j + 1]:
                    best[j + 1], back[j + 1] = best[i] + m.scores[piece], (i, piece)
            end = i + _char_size(word[i])
            if best[i] + m.unknown > best[end]:
                best[end], back[end] = best[i] + m.unknown, (i, -1)
        out, at = [], len(word)
        while at:
            i, piece = back[at]
            out += [piece] if piece >= 0 else [m.bytes[b] for b in reversed(word[i:at])]
            at = i
        return out[::-1]

    def _many(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over words of similar length, one start position at a time for all of them.

        Returns the pieces of all words in a row, and how many each word has.
        """
        m, trie = self.model, self.model.trie
        n, width = len(words), max(map(len, words)) + 5  # a zero byte ends every match
        flat = np.frombuffer(b"".join(w.ljust(width, b"\0") for w in words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64, n)
        # follow the trie from every byte at once; each hit is a piece from one place to a later one
        at = np.flatnonzero(np.arange(width) < sizes[:, None]).astype(np.int32)
        at = at[(flat[at] & 0xC0) != 0x80]
        hits = [(at, at + _CHAR_SIZES[flat[at]], np.full(len(at), -1, np.int32))]
        node, deep = np.zeros(len(at), np.int32), 0
        while len(at):
            child = trie.base[node] + flat[at + deep]
            on = trie.check[child] == node
            at, node, deep = at[on], child[on], deep + 1
            piece = trie.piece[node]
            full = piece >= 0
            hits.append((at[full], at[full] + deep, piece[full]))
        first, last, piece = (np.concatenate(x) for x in zip(*hits))
        order = np.argsort((first % width).astype(np.int16), kind="stable")
        first, last, piece = first[order], last[order], piece[order]
        gain = np.where(piece < 0, m.unknown, m.scores[piece])
        best = np.full(n * width, -np.inf)
        best[::width] = 0
        start, via = np.zeros(n * width, np.int32), np.zeros(n * width, np.int32)
        bounds = np.searchsorted(first % width, np.arange(width + 1))
        for a, b in zip(bounds[:-1], bounds[1:]):
            total = best[first[a:b]] + gain[a:b]
            # one start and several lengths: no two of these hits end in the same place, but for the unknown character
            known = piece[a:b] >= 0
            for some in (~known, known):
                better = np.flatnonzero(some & (total > best[last[a:b]]))
                to = last[a:b][better]
                best[to], start[to], via[to] = total[better], first[a:b][better], piece[a:b][better]
        # walk back from every word's end at once
        at, rows, steps = np.arange(n) * width + sizes, np.arange(n), []
        while len(rows):
            steps.append((rows, start[at], at, via[at]))
            at = start[at]
            on = at % width > 0
            at, rows = at[on], rows[on]
        row, first, last, piece = (np.concatenate(x) for x in zip(*steps[::-1]))
        size = np.where(piece >= 0, 1, last - first)
        owner, place = np.repeat(row, size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        ids = np.repeat(piece, size)
        raw = ids < 0
        ids[raw] = m.bytes[flat[(np.repeat(first, size) + place)[raw]]]
        order = np.argsort(owner, kind="stable")
        return ids[order], np.bincount(owner, minlength=n)

    def _learn(self, words: list[bytes]) -> None:
        marked = [w.replace(b" ", MARKER) for w in words]
        order = sorted(range(len(words)), key=lambda i: len(marked[i]))
        self.known.update(zip(map(words.__getitem__, order), range(len(self.known), len(self.known) + len(words))))
        marked = [marked[i] for i in order]
        short = bisect_right(marked, LONG, key=len)
        found = [self._many(marked[a : min(a + 4096, short)]) for a in range(0, short, 4096)]
        for ids in map(self._one, marked[short:]):
            found.append((np.array(ids, np.int32), np.array([len(ids)])))
        self.flat = np.concatenate([self.flat, *(ids for ids, _ in found)]).astype(np.int32)
        self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(np.concatenate([n for _, n in found]))]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of all texts in a row, and how many each text has."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        marked = [(b" " + t if t and self.model.prefix else t).replace(MARKER, b" ") for t in texts]
        chunks = [self.model.chunk.findall(t) for t in marked]
        flat = list(chain.from_iterable(chunks))
        if new := set(flat).difference(self.known):
            self._learn(sorted(new))
        words = np.array(list(map(self.known.__getitem__, flat)), np.int64)
        size = self.starts[words + 1] - self.starts[words]
        at = np.repeat(self.starts[words] - np.cumsum(size) + size, size) + np.arange(size.sum())
        total = np.r_[0, np.cumsum(size)][np.cumsum([0, *map(len, chunks)])]
        return self.flat[at], np.diff(total)


_CHAR_SIZES = np.array([1] * 192 + [2] * 32 + [3] * 16 + [4] * 16, np.int32)


def _char_size(lead: int) -> int:
    return int(_CHAR_SIZES[lead])


def _encode(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(model)
    for batch in batches:
        for a in range(0, batch.num_rows, 1024):
            rows = batch.slice(a, 1024)
            texts = texts_of(rows.column("text"))
            ids, counts = encoder.encode(texts)
            ends = np.cumsum(counts)
            exact = [decode(model, ids[e - n : e].tolist()) == t for t, e, n in zip(texts, ends, counts)]
            columns = [rows.column(i) for i in range(rows.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*columns, lists(ids, counts, pa.int32()), pa.array(counts, pa.int64()), pa.array(exact)],
                [*rows.schema.names, "piece_ids", "n_pieces", "exact"],
            )


def _decode(batches: Iterator[pa.RecordBatch], model: PieceModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a in range(0, batch.num_rows, 1024):
            rows = batch.slice(a, 1024)
            texts = [None if ids is None else decode(model, ids).decode("utf-8", "replace") for ids in rows.column("piece_ids").to_pylist()]
            columns = [rows.column(i) for i in range(rows.num_columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*rows.schema.names, "text"])


def read_model(spark: SparkSession, path: str) -> PieceModel:
    """Load a model file from any storage Spark can read."""
    return PieceModel(bytes(spark.read.format("binaryFile").load(path).first().content))


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text") -> DataFrame:
    """Add ``piece_ids``, ``n_pieces`` and ``exact`` (decoding gives the text back) to each document.

    Only a text that itself holds the space marker U+2581 does not come back exactly: its
    markers return as spaces.  Null and empty texts have no pieces and are exact.  Repeated
    rows are encoded alike.  All other columns stay; ones named like an added column are
    replaced.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_model(spark, model_path))
    others = docs.drop("piece_ids", "n_pieces", "exact")
    if text_col != "text":
        others = others.withColumn("text", F.col(text_col))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema)
    return others.mapInArrow(lambda b: _encode(b, model.value), f"{schema}, piece_ids array<int>, n_pieces bigint, exact boolean")


def decode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``text``, what the ``piece_ids`` of each row stand for.

    Null ids give a null text, and no ids an empty one.  Bytes that are not UTF-8, as in a cut
    list of ids, become U+FFFD.  An id that the model does not have is an error.  All other
    columns stay; one named ``text`` is replaced.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    model = spark.sparkContext.broadcast(read_model(spark, model_path))
    others = docs.drop("text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others.schema)
    return others.mapInArrow(lambda b: _decode(b, model.value), f"{schema}, text string")


def encoded_documents(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Documents as SentencePiece ids, with the round trip checked.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_pieces(docs, model_path or default_model()).drop("text")


def default_model() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
