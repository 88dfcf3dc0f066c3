"""Connected components of links between rows, wherever the links lie."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.staging import staged


def _towards_least(links: DataFrame) -> DataFrame:
    """Replace each link to a larger neighbour by one from it to the least neighbour."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _stars(links: DataFrame) -> DataFrame:
    """Link a row and its smaller neighbours to the least of them."""
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    moved = down.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least)


def components(links: DataFrame) -> DataFrame:
    """The least member of each linked row's component.

    ``links`` has two columns of numbers.  Returns ``node`` and ``component`` for every number
    that is linked to another.  Each round halves long chains and only aggregates and joins, so
    neither a large component nor a much-linked row has to fit into one task.
    """
    links = staged(links.toDF("a", "b").where("a != b").distinct(), "links")
    state = None
    while True:
        links = staged(_stars(_towards_least(links)).where("a != b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.toDF("node", "component")
        state = now
