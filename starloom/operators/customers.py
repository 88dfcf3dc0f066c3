"""What customers do over time: returns, repeat purchases, and how good they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import parse_invoice_time
from starloom.functions.numbers import parse_quantity
from starloom.operators.cleaning import ORDER_COLUMNS, trimmed_order_lines
from starloom.operators.facts import FACT_KEY
from starloom.operators.ranking import count_below
from starloom.operators.reports import MONEY, current_prices, line_value, percent


def cancellations(raw_lines: DataFrame) -> DataFrame:
    """Cancelled units per invoice, product and customer, with the latest time that parses.

    Cancellations have an invoice number starting with C and a negative quantity; repeated
    deliveries of a line count once.
    """
    lines = trimmed_order_lines(raw_lines).where(F.col("invoiceno").startswith("C")).select(*ORDER_COLUMNS).distinct()
    lines = lines.withColumn("_q", parse_quantity("quantity")).where(F.col("_q") < 0)
    return lines.groupBy(*FACT_KEY).agg((-F.sum("_q")).alias("units"), F.max(parse_invoice_time("invoicedate")).alias("cancelled_at"))


def match_cancellations(cancelled: DataFrame, fact: DataFrame) -> DataFrame:
    """Each cancellation beside the customer's latest purchase of the product not after it.

    Purchases and cancellations run in one time-ordered stream per customer, product and month,
    with the latest purchase carried forward; what earlier months leave is carried over from one
    row a month, so even a customer with most of the sales is spread over tasks.
    """
    pair = ["stockcode", "customerid"]
    bought = fact.where(F.col("invoicedate").isNotNull() & ~F.col("invoiceno").startswith("C")).select(
        *pair, F.col("invoicedate").alias("at"), F.struct(F.col("invoicedate").alias("at"), "invoiceno").alias("purchase"))
    dated = cancelled.where(F.col("cancelled_at").isNotNull() & F.col("customerid").isNotNull())
    asked = dated.select(*pair, F.col("cancelled_at").alias("at"), F.struct("invoiceno", "units").alias("asked"))
    stream = bought.unionByName(asked, allowMissingColumns=True).withColumn("month", F.trunc("at", "month"))

    same_month = Window.partitionBy(*pair, "month").orderBy("at")  # rows of one time see each other
    earlier = Window.partitionBy(*pair).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = stream.groupBy(*pair, "month").agg(F.max("purchase").alias("last"), F.count("asked").alias("questions"))
    months = months.withColumn("before", F.max("last").over(earlier)).where("questions > 0").select(*pair, "month", "before")
    found = (stream.withColumn("latest", F.max("purchase").over(same_month)).where("asked is not null").join(months, [*pair, "month"])
             .select("asked.invoiceno", *pair, "asked.units", F.col("at").alias("cancelled_at"), F.coalesce("latest", "before").alias("p")))
    rest = cancelled.where(F.col("cancelled_at").isNull() | F.col("customerid").isNull())
    days = F.datediff(F.to_date("cancelled_at"), F.to_date("purchased_at")).cast("bigint")
    return (found.select("*", F.col("p.invoiceno").alias("purchase_invoiceno"), F.col("p.at").alias("purchased_at")).drop("p")
            .unionByName(rest, allowMissingColumns=True).withColumn("days_between", days)
            .select(*FACT_KEY, "units", "cancelled_at", "purchase_invoiceno", "purchased_at", "days_between"))


def repeat_purchase_rates(fact: DataFrame) -> DataFrame:
    """Per month, the customers who bought, and those who had bought in any earlier month."""
    active = fact.where(F.col("invoicedate").isNotNull()).select("customerid", F.trunc("invoicedate", "month").alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("customerid"))
    months = active.withColumn("again", first < F.col("month")).groupBy("month").agg(
        F.count("*").alias("buyers"), F.count_if("again").alias("repeat_buyers"))
    return months.withColumn("repeat_rate", percent("repeat_buyers", "buyers").cast("double"))


def rfm_scores(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Recency, frequency and spending per customer, each scored from 1 to 5 (best).

    A score is one plus five times the share of customers who are strictly worse, rounded down;
    customers without a dated purchase are the least recent.
    """
    newest = fact.select(F.to_date(F.max("invoicedate"))).scalar()
    customers = (fact.join(current_prices(products_dim), "stockcode").groupBy("customerid")
                 .agg(F.datediff(newest, F.to_date(F.max("invoicedate"))).cast("bigint").alias("recency_days"),
                      F.count_distinct("invoiceno").alias("frequency"),
                      F.round(F.sum(line_value()), 2).cast(MONEY).alias("monetary")))
    customers = customers.withColumn("_recent", -F.col("recency_days")).checkpoint()
    n = customers.count()

    def score(worse: str) -> Column:
        return (F.floor(F.col(worse) * 5 / n) + 1).cast("int")

    out = customers
    for metric, name in (("_recent", "recency"), ("frequency", "frequency"), ("monetary", "monetary")):
        below = count_below(customers, metric, "_worse").withColumnRenamed(metric, "_value")
        out = out.join(below, F.col(metric).eqNullSafe(F.col("_value"))).withColumn(f"{name}_score", score("_worse")).drop("_value", "_worse")
    return out.drop("_recent")
