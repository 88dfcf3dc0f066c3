"""How sales of a product family respond to price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.products import product_code
from starloom.operators.reports import price_history


def price_elasticity(fact: DataFrame, products_dim: DataFrame, days: int = 30) -> DataFrame:
    """Units a family sold in the ``days`` before and after each day one of its prices changed.

    Daily sales are added up along each family, and a window's units are the difference of two
    of these sums, so windows may overlap at no cost.  Mean prices cover the members on sale
    both the day before and on the day.  ``elasticity`` is the relative change in units by that
    in price; null without earlier sales, if the means are equal, or if a window reaches beyond
    the first or last day of sales.
    """
    family = product_code("stockcode").alias("product_code")
    changes = (price_history(products_dim).where("price_change != 0")
               .groupBy(family, F.col("eff_start_date").alias("change_date")).agg(F.count("*").alias("changed_products")))

    # The running sum is read at three ends: before both windows, between them and after both.
    ends = F.explode(F.array(*(F.struct(F.date_add("change_date", d).alias("day"), F.lit(name).alias("end"))
                               for name, d in (("start", -days - 1), ("middle", -1), ("stop", days - 1)))))
    asked = changes.select("product_code", "change_date", ends.alias("_e")).select("product_code", "change_date", "_e.*")
    daily = fact.where("invoicedate is not null").groupBy(family, F.to_date("invoicedate").alias("day")).agg(F.sum("quantity").alias("units"))
    running = F.coalesce(F.sum("units").over(Window.partitionBy("product_code").orderBy("day")), F.lit(0))
    read = daily.unionByName(asked, allowMissingColumns=True).withColumn("sold", running).where("end is not null")

    def at(end: str):
        return F.max(F.when(F.col("end") == end, F.col("sold")))

    units = read.groupBy("product_code", "change_date").agg(
        (at("middle") - at("start")).alias("units_before"), (at("stop") - at("middle")).alias("units_after"))

    versions = products_dim.select(family, "stockcode", "unitprice", "eff_start_date", "eff_end_date")
    now, before = F.col("change_date"), F.date_sub("change_date", 1)

    def price_on(day):
        return F.max(F.when((F.col("eff_start_date") <= day) & (day < F.col("eff_end_date")), F.col("unitprice")))

    members = (changes.join(versions, "product_code").where((F.col("eff_start_date") <= now) & (before < F.col("eff_end_date")))
               .groupBy("product_code", "change_date", "stockcode").agg(price_on(before).alias("old"), price_on(now).alias("new"))
               .where("old is not null and new is not null"))
    prices = members.groupBy("product_code", "change_date").agg(
        *(F.avg(F.col(c).cast("double")).alias(f"{c}_price") for c in ("old", "new")), (F.sum("old") == F.sum("new")).alias("_equal"))

    first, last = (fact.select(F.to_date(f("invoicedate"))).scalar() for f in (F.min, F.max))
    known = (F.date_sub(now, days) >= first) & (F.date_add(now, days - 1) <= last) & (F.col("units_before") > 0) & ~F.col("_equal")
    response = (F.col("units_after") - F.col("units_before")) / F.col("units_before")
    change = (F.col("new_price") - F.col("old_price")) / F.col("old_price")
    return (changes.join(units, ["product_code", "change_date"]).join(prices, ["product_code", "change_date"], "left")
            .select("product_code", "change_date", "changed_products", "units_before", "units_after", "old_price", "new_price",
                    F.when(known, F.try_divide(response, change)).alias("elasticity")))
