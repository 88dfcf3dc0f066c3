"""The silver and gold layers, built lazily from a bronze root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom import schemas
from starloom.operators.categories import catalogue, categorize_products
from starloom.operators.cleaning import (
    OrderCleaning,
    clean_customers,
    clean_order_lines,
    clean_products,
)
from starloom.operators.facts import fact_rows
from starloom.operators.scd import current_versions, scd1_upsert, scd2_merge
from starloom.sources.countries import country_lookup, read_countries
from starloom.sources.feeds import CUSTOMER_FEED, ORDER_FEED, PRODUCT_FEED, read_feed


def countries(spark: SparkSession, root: str) -> DataFrame:
    return country_lookup(read_countries(spark, root))


def raw_customers(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, CUSTOMER_FEED)


def raw_products(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, PRODUCT_FEED)


def raw_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_feed(spark, root, ORDER_FEED)


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return clean_customers(raw_customers(spark, root), countries(spark, root))


def silver_products(spark: SparkSession, root: str, strict_codes: bool = False) -> DataFrame:
    return clean_products(raw_products(spark, root), strict_codes)


def empty(spark: SparkSession, schema) -> DataFrame:
    """An empty table the optimizer can see is empty and remove."""
    return spark.createDataFrame([], schema).limit(0)


def customer_dim(spark: SparkSession, root: str, touch_unchanged: bool = True) -> DataFrame:
    """customer_dim after loading every customer feed day in order."""
    return scd1_upsert(empty(spark, schemas.CUSTOMER_DIM), silver_customers(spark, root),
                       "customerid", schemas.CUSTOMER_VALUES, touch_unchanged=touch_unchanged)


def product_history(spark: SparkSession, root: str) -> DataFrame:
    """The type 2 product history after loading every product feed day in order."""
    return scd2_merge(empty(spark, schemas.PRODUCT_HISTORY), silver_products(spark, root),
                      "stockcode", schemas.PRODUCT_VALUES)


def product_categories(spark: SparkSession, root: str) -> DataFrame:
    return categorize_products(catalogue(silver_products(spark, root)))


def with_categories(history: DataFrame, categories: DataFrame) -> DataFrame:
    """Attach each stock code's family code and category to its versions."""
    cats = categories.select("stockcode", "product_code", "product_category")
    return (history.join(cats, "stockcode", "left")
            .select("stockcode", "description", "unitprice", "product_code", "product_category",
                    *(c for c in history.columns
                      if c not in ("stockcode", "description", "unitprice",
                                   "eff_start_date", "eff_end_date")),
                    "eff_start_date", "eff_end_date"))


def products_dim(spark: SparkSession, root: str) -> DataFrame:
    return with_categories(product_history(spark, root), product_categories(spark, root))


def order_cleaning(spark: SparkSession, root: str, observe: bool = False) -> OrderCleaning:
    return clean_order_lines(raw_orders(spark, root), customer_dim(spark, root),
                             product_history(spark, root), observe=observe)


def orders_fact(spark: SparkSession, root: str) -> DataFrame:
    """orders_fact after merging every order batch."""
    return fact_rows(order_cleaning(spark, root).lines)


def current_products(spark: SparkSession, root: str) -> DataFrame:
    return current_versions(product_history(spark, root))
