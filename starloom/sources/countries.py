"""The country service records and the lookup flattened from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources import fs

# One record per country, as the country service delivers it.
COUNTRY_SCHEMA = T.StructType([
    T.StructField("cca3", T.StringType(), True),
    T.StructField("name", T.StructType([
        T.StructField("common", T.StringType(), True),
        T.StructField("official", T.StringType(), True),
    ]), True),
    T.StructField("continents", T.ArrayType(T.StringType()), True),
])


def read_countries(spark: SparkSession, root: str) -> DataFrame:
    """Country records under ``root``: Parquet ``country_ref.parquet``, or a
    JSON array of records in ``country_ref.json`` read with the declared schema."""
    base = root.rstrip("/")
    parquet = f"{base}/country_ref.parquet"
    if fs.exists(spark, parquet):
        return spark.read.schema(COUNTRY_SCHEMA).parquet(parquet)
    return spark.read.schema(COUNTRY_SCHEMA).option("multiLine", True).json(f"{base}/country_ref.json")


def country_lookup(records: DataFrame) -> DataFrame:
    """Flatten records to ``country, country_code, region``.

    ``country`` is ``name.common``, ``country_code`` is ``cca3`` and
    ``region`` the first continent (null for an empty list).  Text is copied
    unchanged, accents included.
    """
    return records.select(
        F.col("name.common").alias("country"),
        F.col("cca3").alias("country_code"),
        F.get(F.col("continents"), 0).alias("region"),
    )
