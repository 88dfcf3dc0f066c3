"""Bronze to silver jobs and feed checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.dates import hour_of, parse_invoice_time
from starloom.operators import cleaning
from starloom.operators.joins import partitions_for
from starloom.plans import layers


def country_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Country service records flattened to country, code and region."""
    return layers.countries(spark, root)


def clean_customer_feed(spark: SparkSession, root: str) -> DataFrame:
    """Silver customers, one row per feed day and customer that survives."""
    return layers.silver_customers(spark, root)


def clean_product_feed(spark: SparkSession, root: str) -> DataFrame:
    """Silver products, one row per feed day and stock code."""
    return layers.silver_products(spark, root)


def clean_product_feed_strict(spark: SparkSession, root: str) -> DataFrame:
    """Silver products with whole-code validation of stock codes."""
    return layers.silver_products(spark, root, strict_codes=True)


def clean_order_feed(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines: validated, repeats dropped, keys checked, summed."""
    return layers.order_cleaning(spark, root).collapsed.select(
        "invoiceno", "stockcode", "invoicedate", "customerid", "quantity")


def drop_shared_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Silver order lines without invoices recorded under two customers."""
    return cleaning.drop_shared_invoices(clean_order_feed(spark, root), layers.raw_orders(spark, root))


def shared_invoices_report(spark: SparkSession, root: str) -> DataFrame:
    """Invoices recorded under more than one customer, with customers and raw lines."""
    return cleaning.shared_invoices(layers.raw_orders(spark, root)).select("invoiceno", "customers", "lines")


def quarantine_customers(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer rows that never reach silver, with the first reason and the row count."""
    return cleaning.quarantine_customers(layers.raw_customers(spark, root), layers.countries(spark, root))


def quarantine_products(spark: SparkSession, root: str) -> DataFrame:
    """Raw product rows failing validation, with the first failed rule and the row count."""
    return cleaning.quarantine_products(layers.raw_products(spark, root))


def quarantine_order_lines(spark: SparkSession, root: str) -> DataFrame:
    """Distinct trimmed order lines the silver load rejects, with the first failed check."""
    return cleaning.quarantine_order_lines(layers.raw_orders(spark, root), layers.customer_dim(spark, root),
                                           layers.product_history(spark, root))


def duplicate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order lines delivered more than once, exactly as delivered."""
    raw = layers.raw_orders(spark, root)
    return (raw.repartition(partitions_for(raw), *cleaning.ORDER_COLUMNS)
            .groupBy(*cleaning.ORDER_COLUMNS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("batch_hour").alias("first_arrival"),
                 F.max("batch_hour").alias("last_arrival"))
            .where(F.col("copies") > 1))


def invoice_time_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw invoice time text and how it parses."""
    return (layers.raw_orders(spark, root).where(F.col("invoicedate").isNotNull())
            .groupBy("invoicedate").agg(F.count(F.lit(1)).alias("lines"))
            .select("invoicedate", parse_invoice_time("invoicedate").alias("invoice_time"), "lines"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of whole hours between invoice hour and arrival hour."""
    raw = layers.raw_orders(spark, root)
    t = raw.select("batch_hour", parse_invoice_time("invoicedate").alias("_t")).where(F.col("_t").isNotNull())
    hours = F.timestamp_diff("HOUR", hour_of(F.col("_t")), F.col("batch_hour"))
    return (t.groupBy(hours.cast("bigint").alias("lateness_hours"))
            .agg(F.count(F.lit(1)).alias("lines")))


def feed_quality_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and day: rows received and rows surviving cleaning."""
    def side(name: str, raw: DataFrame, kept: DataFrame) -> DataFrame:
        r = raw.groupBy("feed_date").agg(F.count(F.lit(1)).alias("raw_rows"))
        k = kept.groupBy("feed_date").agg(F.count(F.lit(1)).alias("kept_rows"))
        return (r.join(k, "feed_date", "left")
                .select(F.lit(name).alias("feed"), "feed_date", "raw_rows",
                        F.coalesce("kept_rows", F.lit(0)).cast("bigint").alias("kept_rows")))

    return side("customers", layers.raw_customers(spark, root), layers.silver_customers(spark, root)).unionByName(
        side("products", layers.raw_products(spark, root), layers.silver_products(spark, root)))
