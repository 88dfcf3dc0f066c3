"""Remove long byte strings that occur more than once in a corpus.

Suffixes that agree on their first ``length`` bytes are found by the naming step of bucket
refinement: a suffix's bucket and the bucket at a later offset together name a bucket of
twice the depth.  Buckets are named by content, so every task refines its own texts and no
suffix array is built or sorted across the corpus; Spark finds the buckets with more than one
suffix, for runs of neighbouring suffixes at once (see ``repeats``).
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.repeats import KEY, Windows, covered, keyed, repeated_windows
from starloom.llm.sequences import slices


def _strip(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in slices(batch, "text", 1 << 22):
            spans = [covered(r, a, length) for r, a in zip(rows.column("runs").to_pylist(), rows.column("at").to_pylist())]
            kept = []
            for text, cut in zip(texts, spans):
                edges = [0, *(x for span in cut for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            removed = [len(t) - len(k) for t, k in zip(texts, kept)]
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("id"),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(kept, pa.binary()),
                    pa.array([[{"first": a, "end": b} for a, b in s] for s in spans], pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
                ],
                ["id", "n_bytes", "n_removed", "kept", "spans"],
            )


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """Drop every byte that lies in a ``length``-byte string found anywhere else too.

    Texts are taken as UTF-8.  The other occurrence may be in the same document and may
    overlap, but never spans two documents; strings are judged on the input.  Returns one row
    per input row: the id, ``n_bytes``, ``n_removed``, ``kept`` (the remaining bytes, which may
    hold parts of characters) and ``spans`` (removed byte ranges, end exclusive).

    A null or empty text has no bytes.  Repeated rows and equal texts count as occurrences of
    each other; null ids are kept as they are.  Other columns are not read, whatever they are
    called.  An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    gram = 1 << max(0, ((length - 1) // 2).bit_length() - 1)  # long grams seldom meet by chance
    runs = repeated_windows(source, "text", Windows("byte", length, gram))
    kind = source.schema["id"].dataType.simpleString()
    joined = keyed(source, "text").join(runs, KEY, "left").select("id", "text", "runs", "at")
    return joined.mapInArrow(
        lambda b: _strip(b, length),
        f"id {kind}, n_bytes bigint, n_removed bigint, kept binary, spans array<struct<first:bigint,end:bigint>>",
    ).withColumnRenamed("id", id_col)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 400-byte strings that occur elsewhere: counts and a digest of what is kept."""
    cleaned = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "spans"
    )
