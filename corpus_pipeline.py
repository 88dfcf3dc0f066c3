"""Prepare a corpus for training: clean, deduplicate, mix and encode documents.

Every stage takes the documents its predecessor kept and returns documents in the same
columns; the last one adds their pieces.  Write each result to storage before the next
stage reads it, as ``run`` does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.cuckoo_index import find_copies
from starloom.llm.line_quality import judge
from starloom.llm.piece_tokenizer import default_model, encode_pieces
from starloom.llm.shingle_join import near_duplicates
from starloom.llm.source_mix import mix_sources
from starloom.llm.staging import staged


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that fail them.

    Null and empty texts are rejected; other columns may be null.
    """
    kept = judge(docs).where("kept").withColumn("text", F.col("clean_text"))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of all with the same text, ignoring the case of A-Z: the one with the largest id.

    Null texts are copies of empty ones.  Repeated rows become one.
    """
    capitals, small = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    digest = F.unhex(F.sha2(F.translate(F.coalesce("text", F.lit("")), capitals, small), 256))
    keep = find_copies(docs).where("kept").select(F.col("doc_id").alias("keep_id"), F.col("digest").alias("keep_digest"))
    marked = docs.withColumn("_digest", digest)
    same = marked["doc_id"].eqNullSafe(keep["keep_id"]) & (marked["_digest"] == keep["keep_digest"])
    return marked.join(keep, same, "left_semi").dropDuplicates(["doc_id", "_digest"]).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the least id.

    Documents without words are in no group and stay, as do rows without an id.
    Repeated rows become one.
    """
    first = near_duplicates(docs).where("doc_id = component_id").select(F.col("doc_id").alias("first_id"))
    kept = docs.join(first, docs["doc_id"] == first["first_id"], "left_semi")
    return kept.dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the source mix takes them: not at all, once or twice.

    Documents without a source count as one more source; ones without words follow the
    same seeded order.
    """
    return mix_sources(docs).where("copies > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with their SentencePiece ids; null and empty texts have none."""
    return encode_pieces(docs, default_model())


STAGES = [
    ("quality rules", clean_lines),
    ("exact copies", drop_copies),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
