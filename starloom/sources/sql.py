"""SQL over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run Spark SQL with each keyword DataFrame bound to its name.

    Tables are passed as named parameters of ``spark.sql`` and referenced as
    ``{name}`` in the text, so no session-wide temporary view is created and
    concurrent jobs cannot see each other's tables.
    """
    return spark.sql(sql, **tables)
