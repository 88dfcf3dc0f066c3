"""Score text quality with a small convolutional network over bytes, in numpy.

A text is read in overlapping chunks of 32 bytes that cover all of it.  Learned filters look
at each chunk, the strongest answer of every filter over the whole text is kept, and these
are combined into one probability.  A filter sees, for each 8 bytes of its chunk, how many are
of each kind (small and capital letters, digits, spaces, marks and so on) and how well they
repeat what stood up to 32 bytes before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sequences import slices, texts_of

KINDS = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" ", b"\n", b"!?", b"|", b"#*$%&<>", b".,;:'\"()-"]
GROUP, CHUNK, STEP, LAGS = 8, 4, 2, range(2, 33)
INPUTS = CHUNK * (len(KINDS) + 2)

_KIND = np.full(256, len(KINDS), np.uint8)
for _number, _bytes in enumerate(KINDS):
    _KIND[list(_bytes)] = _number
_KIND[0] = 255


def _per_group(marks: np.ndarray) -> np.ndarray:
    """Number of marks in each group of 8: adds the bytes of a 64-bit word by one multiplication."""
    return (marks.view(np.uint64) * np.uint64(0x0101010101010101) >> np.uint64(56)).astype(np.uint8)


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The inputs of all chunks of all texts, and each text's first chunk."""
    stride = GROUP * STEP
    padded = [t.replace(b"\0", b" ").ljust(-(-(len(t) + 1) // stride) * stride + 2 * stride, b"\0") for t in texts]
    data = np.frombuffer(b"".join(padded), np.uint8)
    kinds, filled = _KIND[data], data != 0
    seen = [_per_group(kinds == k) for k in range(len(KINDS) + 1)]
    again = np.zeros(len(data) // GROUP, np.uint8)
    same = np.zeros(len(data), bool)
    for lag in LAGS:
        np.equal(data[lag:], data[:-lag], out=same[lag:])
        same[:lag] = False
        np.maximum(again, _per_group(same & filled), out=again)
    groups = np.stack([*seen, again], 1).astype(np.float32) / GROUP
    groups = np.concatenate([groups, np.zeros((CHUNK, groups.shape[1]), np.float32)])
    count = len(data) // stride
    inputs = np.concatenate([groups[i : i + count * STEP : STEP] for i in range(CHUNK)], 1)
    ends = np.cumsum([len(p) // stride for p in padded])
    inputs[ends - 1] = 0  # the last chunk starts in the padding and would reach into the next text
    return inputs, np.r_[0, ends[:-1]]


@dataclass
class ByteNetwork:
    """Filters over chunks, max-pooled over the text, and a logistic output."""

    filters: np.ndarray
    shift: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[bytes]) -> np.ndarray:
        inputs, first = chunks(texts)
        strongest = np.maximum.reduceat(inputs @ self.filters, first) + self.shift
        return 1 / (1 + np.exp(-(np.maximum(strongest, 0) @ self.weights + self.bias)))


def train(texts: list[bytes], labels: np.ndarray, filters: int = 16, epochs: int = 40, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fit a network by gradient descent on log loss; the same rows and seed give the same network."""
    rng = np.random.default_rng(seed)
    rows = [chunks([t])[0] for t in texts]
    labels = labels.astype(np.float32)
    values = [rng.normal(0, 0.3, (INPUTS, filters)), np.zeros(filters), rng.normal(0, 0.3, filters), np.zeros(1)]
    values = [v.astype(np.float32) for v in values]
    speed, size, step = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values], 0
    for _ in range(epochs if len(rows) else 0):
        for batch in np.array_split(rng.permutation(len(rows)), -(-len(rows) // 128)):
            w, shift, out, bias = values
            inputs = np.concatenate([rows[i] for i in batch])
            first = np.cumsum([0, *(len(rows[i]) for i in batch)])
            answers = inputs @ w
            top = np.stack([a + answers[a:b].argmax(0) for a, b in zip(first[:-1], first[1:])])
            pooled = answers[top, np.arange(filters)] + shift
            active = np.maximum(pooled, 0)
            error = (1 / (1 + np.exp(-(active @ out + bias))) - labels[batch]) / len(batch)
            back = error[:, None] * out * (pooled > 0)
            slopes = [np.einsum("tf,tfi->if", back, inputs[top]), back.sum(0), active.T @ error, error.sum(keepdims=True)]
            step += 1
            for value, slope, v, s in zip(values, slopes, speed, size):  # Adam
                v += 0.1 * (slope - v)
                s += 0.001 * (slope**2 - s)
                value -= rate * (v / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return ByteNetwork(values[0], values[1], values[2], float(values[3][0]))


def _score(batches: Iterator[pa.RecordBatch], network: ByteNetwork) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch, "text"):
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(network.score(texts), pa.float64())], ["id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 3000, least: float = 0.3) -> DataFrame:
    """Score every document with a network learned from labelled ones.

    ``labels`` has the id of a document and its ``label`` (0 or 1).  At most ``sample`` of its rows,
    chosen by a hash of the id, are used to fit the network, and only their texts are fetched; that
    is the only bound.  Of texts with one id the least is learned.  Returns one row per
    input row: the id, ``score`` (0 to 1, higher for label 1) and ``predicted`` (1 from ``least`` on).

    Null texts count as empty, and empty texts get a score too.  Rows with a null label are not
    learned from.  Without labelled rows all scores are alike.  Repeated rows score alike and
    null ids are kept.  Other columns are not read.  An empty table gives an empty result.
    """
    known = labels.where("label is not null").select(F.col(id_col).alias("_id"), F.col("label").cast("int").alias("label"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("_id"), "_id", "label").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    fetched = texts.join(chosen, F.col("id") == F.col("_id")).groupBy("_id", "label").agg(F.min("text").alias("text"))
    rows = fetched.orderBy(F.xxhash64("_id"), "_id", "label").toArrow()
    network = train(texts_of(rows.column("text").combine_chunks()), rows.column("label").to_numpy())
    network = docs.sparkSession.sparkContext.broadcast(network)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = source.mapInArrow(lambda b: _score(b, network.value), f"id {source.schema['id'].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from labelled ones outside the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = score_quality(docs, labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
