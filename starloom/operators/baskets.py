"""Products bought together, and what to offer because of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Products of a basket that are paired within one task; larger baskets are split.
BLOCK = 200


def baskets(fact: DataFrame) -> DataFrame:
    """Each invoice with the distinct products on it, whoever bought them."""
    return fact.select("invoiceno", "stockcode").distinct()


def basket_counts(items: DataFrame) -> DataFrame:
    """The number of baskets that hold each product."""
    return items.groupBy("stockcode").agg(F.count("*").alias("baskets"))


def frequent_pairs(items: DataFrame, per_thousand: int = 1, block: int = BLOCK) -> DataFrame:
    """Product pairs found together in at least ``per_thousand`` of a thousand baskets.

    A pair is no more frequent than either product, so rare products are dropped before any pair
    is made.  A large basket is dealt in blocks of products, and a task pairs two blocks at most.
    ``support`` is the share of baskets that hold both products, ``lift`` how many times more
    often that is than if they were bought independently.
    """
    total = items.select(F.count_distinct("invoiceno")).scalar()
    common = basket_counts(items).where(F.col("baskets") * 1000 >= total * per_thousand)
    kept = items.join(common, "stockcode")
    sizes = kept.groupBy("invoiceno").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = kept.join(sizes, "invoiceno").withColumn("block", F.pmod(F.hash("stockcode"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("invoiceno", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                         "block", "stockcode", "baskets")
    a, b = dealt.alias("a"), dealt.alias("b")
    both = (a.join(b, ["invoiceno", "low", "high"]).where("a.stockcode < b.stockcode")
            .where((F.least("a.block", "b.block") == F.col("low")) & (F.greatest("a.block", "b.block") == F.col("high"))))
    pairs = (both.groupBy(F.col("a.stockcode").alias("stockcode_a"), F.col("b.stockcode").alias("stockcode_b"))
             .agg(F.count("*").alias("invoices"), F.first("a.baskets").alias("baskets_a"), F.first("b.baskets").alias("baskets_b")))
    pairs = pairs.where(F.col("invoices") * 1000 >= total * per_thousand)
    return pairs.select("stockcode_a", "stockcode_b", "invoices", (F.col("invoices") / total).alias("support"),
                        (F.col("invoices").cast("double") * total / (F.col("baskets_a").cast("double") * F.col("baskets_b"))).alias("lift"),
                        "baskets_a", "baskets_b")


def recommendations(fact: DataFrame, pairs: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products to offer each customer next.

    A product scores by the largest share of a bought product's baskets that also hold it;
    ``because_of`` is that bought product.  Products the customer has bought are left out.

    Most offers never make the first ``k``, so only scores are kept of them; the bought product is
    looked up for the best offers alone.
    """
    def towards(bought: str, offered: str, baskets: str) -> DataFrame:
        return pairs.select(F.col(bought).alias("bought"), F.col(offered).alias("offered"), (F.col("invoices") / F.col(baskets)).alias("share"))

    partners = towards("stockcode_a", "stockcode_b", "baskets_a").unionByName(towards("stockcode_b", "stockcode_a", "baskets_b"))
    bought = fact.select("customerid", F.col("stockcode").alias("bought")).distinct()
    offers = bought.join(partners, "bought").groupBy("customerid", F.col("offered").alias("stockcode")).agg(F.max("share").alias("score"))
    known = bought.withColumnRenamed("bought", "stockcode")
    order = Window.partitionBy("customerid").orderBy(F.desc("score"), F.asc("stockcode"))
    best = (offers.join(known, ["customerid", "stockcode"], "left_anti").withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k))
    reasons = best.join(partners, (F.col("stockcode") == F.col("offered")) & (F.col("score") == F.col("share")))
    own = F.expr("best.customerid <=> own.customerid AND best.bought = own.bought")
    return (reasons.alias("best").join(bought.alias("own"), own, "left_semi").groupBy("customerid", "rank", "stockcode", "score")
            .agg(F.min("bought").alias("because_of")))
