"""The order fact and the reports built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import parse_invoice_time
from starloom.functions.numbers import parse_quantity
from starloom.operators import cleaning, reports
from starloom.operators.facts import FACT_COLUMNS
from starloom.operators.ranking import top_k_dense
from starloom.plans import layers
from starloom.session import materialize


def _gold(spark: SparkSession, root: str):
    return (layers.orders_fact(spark, root), layers.customer_dim(spark, root),
            layers.product_history(spark, root))


def order_fact_merge(spark: SparkSession, root: str) -> DataFrame:
    """orders_fact: one row per invoice, product and customer."""
    return layers.orders_fact(spark, root).select(*FACT_COLUMNS)


def customer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Units and revenue at current prices per customer, with the country."""
    return reports.customer_revenue(*_gold(spark, root)).select("customerid", "country", "units", "revenue")


def top_customers_by_revenue(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Customers with the highest revenue, ties kept within the top ``k`` values."""
    per_customer = reports.customer_revenue(*_gold(spark, root))
    return top_k_dense(per_customer, "revenue", k).select("rank", "customerid", "country", "revenue")


def revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per country at current prices, the total and each country's share."""
    return reports.revenue_by_country(*_gold(spark, root))


def revenue_by_region(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per customer region with customers and each region's share."""
    return reports.revenue_by_region(*_gold(spark, root)).select("region", "customers", "revenue", "share")


def monthly_revenue_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Units and current-price revenue per invoice month and country."""
    return reports.monthly_revenue_by_country(*_gold(spark, root)).select(
        "month", "country", "units", "revenue")


def revenue_at_invoice_price(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per country at the price in force on each invoice's date."""
    return reports.revenue_at_invoice_price(*_gold(spark, root)).select(
        "country", "lines", "units", "revenue")


def sales_by_price_band(spark: SparkSession, root: str) -> DataFrame:
    """Units sold by products above, at and below the mean current price."""
    return reports.sales_by_price_band(layers.orders_fact(spark, root), layers.product_history(spark, root))


def monthly_units_by_band(spark: SparkSession, root: str) -> DataFrame:
    """Units per invoice month and current price band."""
    return reports.monthly_units_by_band(layers.orders_fact(spark, root),
                                         layers.product_history(spark, root)).select(
        "month", "product_group", "units")


def _monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales per product and month computed once, for reports that read them
    several times (the newest invoice date and what sold in its month)."""
    return materialize(reports.product_month_sales(layers.orders_fact(spark, root)))


def _monthly_and_history(spark: SparkSession, root: str):
    return _monthly_sales(spark, root), materialize(layers.product_history(spark, root))


def latest_month_products(spark: SparkSession, root: str) -> DataFrame:
    """Products sold in the month of the newest invoice, with their units."""
    return reports.latest_month_products(_monthly_sales(spark, root))


def top_price_changes(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Current minus last closed price for products sold in the latest month, top ``k`` ranks."""
    return reports.top_price_changes(*_monthly_and_history(spark, root), k)


def top_price_drops(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The largest real price drops since the newest invoice date, top ``k`` ranks."""
    return reports.top_price_drops(*_monthly_and_history(spark, root), k)


def top_products_by_country(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Per country, the products with the most units, ties kept within the top ``k``."""
    return reports.top_products_by_country(layers.orders_fact(spark, root), layers.customer_dim(spark, root), k)


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: invoices, lines, units and first and last invoice times."""
    return reports.customer_purchase_summary(layers.orders_fact(spark, root))


def invoice_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per invoice and customer: lines, units, value at current prices and time."""
    return reports.invoice_totals(layers.orders_fact(spark, root), layers.product_history(spark, root))


def invoice_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """How many invoices have each number of fact lines, with their units."""
    return reports.invoice_size_distribution(layers.orders_fact(spark, root))


def product_sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per current product: units, lines, invoices and distinct buyers."""
    return reports.product_sales_summary(layers.orders_fact(spark, root), layers.product_history(spark, root))


def products_never_sold(spark: SparkSession, root: str) -> DataFrame:
    """Current products with no fact rows."""
    return reports.products_never_sold(layers.orders_fact(spark, root), layers.product_history(spark, root))


def units_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per inferred category, with the number of products in it."""
    return reports.units_by_category(layers.orders_fact(spark, root), layers.product_categories(spark, root))


def family_sales(spark: SparkSession, root: str) -> DataFrame:
    """Units and current-price revenue per product family."""
    return reports.family_sales(layers.orders_fact(spark, root), layers.product_categories(spark, root),
                                layers.product_history(spark, root))


# ------------------------------------------------------------ approximate

# Sketch sizes: HLL with 2^14 buckets has a relative standard error near 0.8%;
# the quantile summaries keep rank error under 1/10000 of the row count.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000


def _approx_distinct(col: str):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K)).cast("bigint")


def approx_buyers_per_country(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per country (mergeable HLL sketches)."""
    fact, dim, _ = _gold(spark, root)
    buyers = fact.select("customerid").join(dim.select("customerid", "country"), "customerid")
    return buyers.groupBy("country").agg(_approx_distinct("customerid").alias("buyers"))


def approx_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Distinct customers per product: one count over distinct pairs, exact at any size."""
    pairs = layers.orders_fact(spark, root).select("stockcode", "customerid").distinct()
    return pairs.groupBy("stockcode").agg(F.count("customerid").alias("buyers"))


def approx_quantity_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of line quantity per product."""
    fact = layers.orders_fact(spark, root)
    q = F.percentile_approx("quantity", [0.5, 0.9], QUANTILE_ACCURACY)
    return (fact.groupBy("stockcode").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("stockcode", "n", F.col("_q")[0].cast("bigint").alias("p50"),
                    F.col("_q")[1].cast("bigint").alias("p90")))


def approx_top_products(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all units sold.

    Units per product come from a map-side combined aggregate, one row per
    product, so the figures are exact and the threshold is a scalar subquery.
    """
    fact = materialize(layers.orders_fact(spark, root))
    per_product = fact.groupBy("stockcode").agg(F.sum("quantity").alias("units"))
    total = fact.select(F.sum("quantity")).scalar()
    return per_product.where(F.col("units") >= total * F.lit(share)).select("stockcode", "units")


# ---------------------------------------------------------------- returns

def cancelled_lines_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Cancellation lines per invoice month and customer country.

    Cancellations carry a ``C`` invoice prefix and negative quantities, so
    the silver load drops them.  Distinct trimmed lines with a whole-number
    quantity are counted once; ``units_returned`` is the negated sum.
    Lines without a customer, or with one missing from the dimension, count under a null country, and
    lines whose time does not parse under a null month.
    """
    t = cleaning.trimmed_order_lines(layers.raw_orders(spark, root))
    lines = (t.where(F.col("invoiceno").startswith("C"))
             .select(*cleaning.ORDER_COLUMNS).distinct()
             .withColumn("q", parse_quantity("quantity")).where(F.col("q").isNotNull()))
    per = (lines.groupBy(F.trunc(parse_invoice_time("invoicedate"), "month").alias("month"), "customerid")
           .agg(F.count(F.lit(1)).alias("lines"), (-F.sum("q")).alias("units_returned")))
    dim = layers.customer_dim(spark, root).select("customerid", "country")
    return (per.join(dim, "customerid", "left")
            .groupBy("month", "country")
            .agg(F.sum("lines").alias("lines"), F.sum("units_returned").alias("units_returned")))


def customer_first_purchase_lag(spark: SparkSession, root: str) -> DataFrame:
    """Days from a customer's first order-line arrival to their first customer record.

    Positive values mean orders arrived before the customer did.
    """
    first = (layers.raw_orders(spark, root)
             .select(F.trim("customerid").alias("customerid"), "batch_hour")
             .groupBy("customerid").agg(F.min("batch_hour").alias("first_order")))
    dim = layers.customer_dim(spark, root).select("customerid", "record_insert_date")
    return (dim.join(first, "customerid")
            .select("customerid", "first_order", "record_insert_date",
                    F.datediff("record_insert_date", F.to_date("first_order")).cast("bigint").alias("lag_days")))
