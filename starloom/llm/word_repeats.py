"""Remove long word passages that occur more than once in a corpus.

The corpus is a de Bruijn graph: each window of ``length`` words is an edge, and an edge met
twice is a repeat.  Edges are never listed one by one.  A nonbranching path, along which
every occurrence continues in the same way, is compacted into pieces that Spark joins by
their content; only where occurrences part are single edges compared.  Source coordinates
carried with each piece turn repeated paths back into spans of each document.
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
            out = {"n_words": [], "n_removed": [], "kept_text": [], "spans": []}
            for text, runs, single in zip(texts, rows.column("runs").to_pylist(), rows.column("at").to_pylist()):
                words, kept, at = text.split(), [], 0
                spans = covered(runs, single, length)
                for a, b in spans:
                    kept += words[at:a]
                    at = b
                kept += words[at:]
                out["n_words"].append(len(words))
                out["n_removed"].append(len(words) - len(kept))
                out["kept_text"].append(b" ".join(kept).decode())
                out["spans"].append([{"first": a, "end": b} for a, b in spans])
            types = (pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([rows.column("id"), *(pa.array(v, t) for v, t in zip(out.values(), types))], ["id", *out])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 35) -> DataFrame:
    """Drop every word that lies in a ``length``-word passage found anywhere else too.

    Words are runs of anything but ASCII white space and are compared unchanged.  The other
    occurrence may be in the same document and may overlap; passages are judged on the input.
    Returns one row per input row: the id, ``n_words``, ``n_removed``, ``kept_text`` (the kept
    words, one space apart) and ``spans`` (removed word ranges, end exclusive).

    A null or empty text has no words and an empty ``kept_text``.  Repeated rows and equal
    texts count as occurrences of each other; null ids are kept as they are.  Other columns
    are not read, whatever they are called.  An empty table gives an empty result.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    runs = repeated_windows(source, "text", Windows("word", length, 8 if length > 16 else 1))
    kind = source.schema["id"].dataType.simpleString()
    spans = "spans array<struct<first:bigint,end:bigint>>"
    joined = keyed(source, "text").join(runs, KEY, "left").select("id", "text", "runs", "at")
    return joined.mapInArrow(
        lambda b: _strip(b, length), f"id {kind}, n_words bigint, n_removed bigint, kept_text string, {spans}"
    ).withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the 35-word passages that occur elsewhere: counts and a digest of what is kept."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "spans")
