"""Dimension jobs and the reports that read only dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom import schemas
from starloom.operators import reports, scd
from starloom.operators.categories import catalogue
from starloom.operators.categories import product_families as families
from starloom.plans import layers

HISTORY_COLUMNS = ("stockcode", "description", "unitprice", "eff_start_date", "eff_end_date")
CUSTOMER_DIM_COLUMNS = ("customerid", "country", "country_code", "region",
                        "record_insert_date", "record_update_date")


def customer_dim_scd1(spark: SparkSession, root: str) -> DataFrame:
    """customer_dim: type 1 upsert of every day's clean customers, in feed order."""
    return layers.customer_dim(spark, root).select(*CUSTOMER_DIM_COLUMNS)


def customer_dim_scd1_strict(spark: SparkSession, root: str) -> DataFrame:
    """customer_dim where the update date moves only on a real change."""
    return layers.customer_dim(spark, root, touch_unchanged=False).select(*CUSTOMER_DIM_COLUMNS)


def customer_country_history(spark: SparkSession, root: str) -> DataFrame:
    """Type 2 history of each customer's country, code and region."""
    stored = layers.empty(spark, "customerid string, country string, country_code string, region string, "
                                 "eff_start_date date, eff_end_date date")
    return scd.scd2_merge(stored, layers.silver_customers(spark, root), "customerid",
                          schemas.CUSTOMER_VALUES).select(
        "customerid", "country", "country_code", "region", "eff_start_date", "eff_end_date")


def product_dim_scd2(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 product history: one version per change of description or price."""
    return layers.product_history(spark, root).select(*HISTORY_COLUMNS)


def current_products(spark: SparkSession, root: str) -> DataFrame:
    """The open version of every product: the current catalogue."""
    return layers.current_products(spark, root).select(*HISTORY_COLUMNS)


PRICE_DATE = dt.date(2025, 7, 15)


def price_as_of(spark: SparkSession, root: str, when: dt.date = PRICE_DATE) -> DataFrame:
    """Each product's version in force on ``when``."""
    return (scd.versions_at(layers.product_history(spark, root), when)
            .select(F.lit(when).alias("as_of"), *HISTORY_COLUMNS))


def price_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product version beside the previous version's price and the change."""
    return reports.price_history(layers.product_history(spark, root))


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """How often and how far each product's price has moved over its history."""
    return reports.price_volatility(layers.product_history(spark, root))


def price_changes_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Per month of a version's start: price rises, cuts and unchanged prices."""
    return reports.price_changes_by_month(layers.product_history(spark, root))


def last_closed_versions(spark: SparkSession, root: str) -> DataFrame:
    """Product versions closed on the latest closing date of the whole history."""
    return scd.last_closed_versions(layers.product_history(spark, root)).select(*HISTORY_COLUMNS)


def product_changes_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per feed day: products new, changed or unchanged against the history."""
    status = scd.scd2_classify(layers.empty(spark, schemas.PRODUCT_HISTORY),
                               layers.silver_products(spark, root), "stockcode", schemas.PRODUCT_VALUES)
    return (status.groupBy("feed_date")
            .agg(F.count(F.when(F.col("status") == "new", 1)).alias("new_products"),
                 F.count(F.when(F.col("status") == "changed", 1)).alias("changed_products"),
                 F.count(F.when(F.col("status") == "unchanged", 1)).alias("unchanged_products")))


def categorize_products(spark: SparkSession, root: str) -> DataFrame:
    """The catalogue with each product's family code and inferred category."""
    return layers.product_categories(spark, root)


def product_families(spark: SparkSession, root: str) -> DataFrame:
    """Families by code with member count and the words all members share."""
    return families(catalogue(layers.silver_products(spark, root)))


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per inferred category: products and the least, mean and greatest price."""
    return reports.category_price_stats(layers.product_categories(spark, root))


def product_price_bands(spark: SparkSession, root: str) -> DataFrame:
    """Current products with the rounded mean price and their price band."""
    return reports.product_price_bands(layers.product_history(spark, root)).select(
        "stockcode", "unitprice", "avg_unit_price", "product_group")


def top_countries_by_customers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Countries with the most customers, ties kept within the top ``k`` counts."""
    return reports.top_countries(layers.customer_dim(spark, root), k)


def rank_countries_all(spark: SparkSession, root: str) -> DataFrame:
    """Every country with its customer count and dense rank, largest first."""
    return reports.rank_countries(layers.customer_dim(spark, root))


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customers first loaded per insert month and country."""
    return reports.new_customers_by_month(layers.customer_dim(spark, root))


def late_arriving_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers with orders that arrived before their first customer record."""
    first = (layers.raw_orders(spark, root)
             .select(F.trim("customerid").alias("customerid"), "batch_hour")
             .groupBy("customerid").agg(F.min("batch_hour").alias("first_order")))
    dim = layers.customer_dim(spark, root).select("customerid", "record_insert_date")
    return (dim.join(first, "customerid")
            .where(F.col("first_order") < F.col("record_insert_date").cast("timestamp_ntz"))
            .select("customerid", "first_order", "record_insert_date"))
