"""Weekly sales forecasts from the order fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Weight of a week against the week after it: sales of 13 weeks ago count half.
FADE = 0.95


def _weighted_mean(origin: int, fade: float) -> Column:
    """Mean units of a product's weeks that are ``origin`` or more weeks old, recent weeks counting more.

    Weeks without sales count as zero, from the product's first sale on.
    """
    known = F.col("age") >= origin
    total = F.sum(F.when(known, F.col("units") * F.pow(F.lit(fade), F.col("age") - origin)))
    weeks = F.max(F.when(known, F.col("age"))) - origin + 1
    weights = (1 - F.pow(F.lit(fade), weeks)) / (1 - fade)
    return F.coalesce(total / weights, F.lit(0.0))


def weekly_units(fact: DataFrame) -> DataFrame:
    """Units per product and week (its Monday), with the last day of a sale in it; undated rows are left out."""
    return (fact.where(F.col("invoicedate").isNotNull())
            .groupBy("stockcode", F.trunc("invoicedate", "week").alias("week"))
            .agg(F.sum("quantity").alias("units"), F.to_date(F.max("invoicedate")).alias("last_day")))


def forecast_units(weekly: DataFrame, ahead: int = 4, fade: float = FADE) -> DataFrame:
    """Forecasts for the coming ``ahead`` weeks and, as a test, for the last ``ahead`` known ones.

    The last known week is the last one that had ended by the newest sale.  One row per product sold by
    then and week.  ``units`` are those sold, null for coming weeks.  A forecast for a known week uses only the
    weeks before all tested ones.  It is a mean in which older weeks fade; a product not sold before gets 0.
    """
    newest = weekly.select(F.max("last_day")).scalar()
    last = F.date_sub(F.trunc(F.date_add(newest, 1), "week"), 7)
    aged = (weekly.withColumn("last_week", last)
            .withColumn("age", (F.date_diff("last_week", "week") / 7).cast("int"))
            .where(F.col("week") <= F.col("last_week")))
    sold = [F.coalesce(F.sum(F.when(F.col("age") == back, F.col("units"))), F.lit(0)) for back in range(ahead)]
    products = aged.groupBy("stockcode", "last_week").agg(
        F.array(*sold).alias("sold"), _weighted_mean(ahead, fade).alias("tested"), _weighted_mean(0, fade).alias("coming"))
    weeks = products.withColumn("step", F.explode(F.sequence(F.lit(1 - ahead), F.lit(ahead))))
    known = F.col("step") <= 0
    return weeks.select(
        "stockcode", F.date_add("last_week", F.col("step") * 7).alias("week"),
        F.when(known, F.get("sold", -F.col("step"))).alias("units"),
        F.when(known, F.col("tested")).otherwise(F.col("coming")).alias("forecast"))
