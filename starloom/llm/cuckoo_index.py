"""Exact duplicates through an index of live digests that takes insertions and deletions.

The index is a table of digests in hash buckets.  Every bucket has a cuckoo filter, which
says for most new digests that they cannot be present, without reading stored keys; hits
are verified against the keys stored in the bucket.  A filter that overflows is rebuilt at
twice the size from those keys.  Digests are summed up before they are dealt to buckets, so
a text with a million copies reaches its bucket as one row per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.sequences import mix, texts_of
from starloom.llm.staging import staged

SLOTS = 4
KEYS_PER_BUCKET = 200_000


class CuckooFilter:
    """A set of 64-bit keys with 16-bit fingerprints, four to a slot row; keys are added in bulk."""

    def __init__(self, rows: int = 64, table: np.ndarray | None = None):
        self.table = np.zeros((rows, SLOTS), np.uint16) if table is None else table

    @classmethod
    def load(cls, raw: bytes) -> CuckooFilter:
        return cls(table=np.frombuffer(raw, np.uint16).reshape(-1, SLOTS).copy())

    def dump(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys >> np.uint64(48)).astype(np.uint16)
        prints[prints == 0] = 1
        return prints, (mix(keys) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def _other(self, prints: np.ndarray, row: np.ndarray) -> np.ndarray:
        return row ^ (mix(prints.astype(np.uint64)) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be present: never wrong about a present key."""
        prints, row = self._places(keys)
        return (self.table[row] == prints[:, None]).any(1) | (self.table[self._other(prints, row)] == prints[:, None]).any(1)

    def insert(self, keys: np.ndarray, rounds: int = 200) -> bool:
        """Add keys; false if the filter overflowed and has to be rebuilt."""
        prints, row = self._places(keys)
        for turn in range(rounds):
            if not len(row):
                return True
            order = np.argsort(row, kind="stable")
            prints, row = prints[order], row[order]
            lead = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            rank = np.arange(len(row)) - np.repeat(lead, np.diff(np.r_[lead, len(row)]))
            free = self.table[row] == 0
            fits = rank < free.sum(1)
            slot = np.argsort(~free, axis=1, kind="stable")[np.arange(len(row)), np.minimum(rank, SLOTS - 1)]
            self.table[row[fits], slot[fits]] = prints[fits]
            first = ~fits & (np.r_[True, row[1:] != row[:-1]] | (rank == free.sum(1)))
            if turn % 2 and first.any():  # every other round, the first one left over swaps with a stored fingerprint
                at, out = row[first], (turn // 2) % SLOTS
                evicted = self.table[at, out].copy()
                self.table[at, out] = prints[first]
                prints[first] = evicted
            prints, row = prints[~fits], self._other(prints[~fits], row[~fits])
        return not len(row)

    def delete(self, keys: np.ndarray) -> None:
        """Take out one fingerprint for each key; the keys must be present."""
        for key in keys:
            prints, row = self._places(np.array([key], np.uint64))
            for at in (row[0], self._other(prints, row)[0]):
                found = np.flatnonzero(self.table[at] == prints[0])
                if len(found):
                    self.table[at, found[0]] = 0
                    break


def filter_of(keys: np.ndarray) -> CuckooFilter:
    """A filter built from stored keys, as large as they need."""
    rows = 1 << max(4, int(len(keys) / SLOTS / 0.85).bit_length())
    while not (made := CuckooFilter(rows)).insert(keys):
        rows *= 2
    return made


def _short(digests: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests), np.uint64)


KEYS = "bucket int, digest binary, keep long, copies long, filter binary"


def _insert(new: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """One bucket after an insertion: its keys, and its filter on a row of its own."""
    cells = old[old["digest"].isna()]
    stored = old[old["digest"].notna()].drop(columns="filter").set_index("digest")
    live = CuckooFilter.load(cells["filter"].iloc[0]) if len(cells) else CuckooFilter()
    new = new.set_index("digest")
    keys = _short(new.index)
    hit = live.contains(keys)
    known = np.zeros(len(new), bool)
    known[hit] = new.index[hit].isin(stored.index)  # a fingerprint is no proof: compare whole digests
    if known.any():
        met = new[known]
        stored.loc[met.index, "keep"] = np.maximum(stored.loc[met.index, "keep"], met["keep"])
        stored.loc[met.index, "copies"] += met["copies"]
    stored = pd.concat([stored, new[~known]]) if len(stored) else new[~known]
    if not live.insert(keys[~known]):
        live = filter_of(_short(stored.index))
    return _rows(new["bucket"].iloc[0] if len(new) else old["bucket"].iloc[0], stored, live)


def _delete(gone: pd.DataFrame, old: pd.DataFrame) -> pd.DataFrame:
    """One bucket after taking out documents; a digest without any is no longer live."""
    if not len(old):
        return _rows(0, old.set_index("digest").iloc[:0], CuckooFilter()).iloc[:0]
    live = CuckooFilter.load(old.loc[old["digest"].isna(), "filter"].iloc[0])
    stored = old[old["digest"].notna()].drop(columns="filter").set_index("digest")
    hit = gone["digest"][live.contains(_short(gone["digest"]))] if len(gone) else gone["digest"]
    met = gone.set_index("digest").loc[hit[hit.isin(stored.index)]]
    stored.loc[met.index, "copies"] -= met["copies"]
    dead = stored["copies"] <= 0
    live.delete(_short(stored.index[dead]))
    return _rows(old["bucket"].iloc[0], stored[~dead], live)


def _rows(bucket: int, stored: pd.DataFrame, live: CuckooFilter) -> pd.DataFrame:
    keys = stored.reset_index(names="digest")[["digest", "keep", "copies"]]
    keys.loc[len(keys)] = [None, 0, 0]
    return keys.assign(bucket=bucket, filter=[None] * (len(keys) - 1) + [live.dump()])[["bucket", "digest", "keep", "copies", "filter"]]


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in batches:
        digests = [hashlib.sha256(t.lower()).digest() for t in texts_of(batch.column("text"))]
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(digests, pa.binary())], ["id", "digest"])


def digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Each document's id and the SHA-256 of its text with A-Z in lower case; null counts as empty."""
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(_digest, "id long, digest binary")


class DigestIndex:
    """The live texts of a corpus; each change gives a new index and leaves the old one as it was."""

    def __init__(self, spark: SparkSession, buckets: int, table: DataFrame | None = None):
        self.spark, self.buckets = spark, buckets
        self.table = spark.createDataFrame([], KEYS) if table is None else table

    def _dealt(self, found: DataFrame) -> DataFrame:
        """Digests with the largest id and number of documents, each in its bucket."""
        summed = found.groupBy("digest").agg(F.max("id").alias("keep"), F.count("*").alias("copies"))
        return summed.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(self.buckets)).cast("int"))

    def _changed(self, found: DataFrame, change) -> DigestIndex:
        table = self._dealt(found).groupBy("bucket").cogroup(self.table.groupBy("bucket")).applyInPandas(change, KEYS)
        return DigestIndex(self.spark, self.buckets, staged(table, "digest-index"))

    def insert(self, found: DataFrame) -> DigestIndex:
        """The index with more documents, given as ``digests`` returns them."""
        return self._changed(found, _insert)

    def delete(self, found: DataFrame) -> DigestIndex:
        """The index without the given documents, which must have been inserted.

        A text stays live while any document has it.  The largest id is not looked up again:
        it keeps naming the text even if that very document was deleted.
        """
        return self._changed(found, _delete)

    def live(self) -> DataFrame:
        """The live digests: ``digest``, ``keep`` (largest id inserted) and ``copies``."""
        return self.table.where("digest is not null").select("digest", "keep", "copies")


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with the one that stays of all documents with its text.

    Texts are equal when identical after lower-casing A-Z.  Returns one row per input row:
    the id, ``keep_id`` (the largest id with the text), ``group_size``, ``kept`` and ``digest``.

    Null texts count as empty.  Null ids never stay if a document with an id has the same text;
    rows that repeat the largest id are all marked as kept.  Other columns are not read,
    whatever they are called.  An empty table gives an empty result.
    """
    found = staged(digests(docs, id_col, text_col), "digests")
    buckets = found.count() // KEYS_PER_BUCKET + docs.sparkSession.sparkContext.defaultParallelism
    live = DigestIndex(docs.sparkSession, int(buckets)).insert(found).live()
    copied = live.where("copies > 1").withColumnRenamed("digest", "text_digest")
    joined = found.join(copied, F.col("digest") == F.col("text_digest"), "left")
    keep = F.when(F.col("copies") > 1, F.col("keep")).otherwise(F.col("id"))
    return joined.select(
        F.col("id").alias(id_col),
        keep.alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("id")).alias("kept"),
        "digest",
    )


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Documents with the copy that stays, the size of their group and their text's digest."""
    marked = find_copies(spark.read.parquet(f"{root}/documents.parquet"))
    return marked.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
