"""What customers from unknown countries would have bought, and the country probably meant."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.numbers import parse_quantity
from starloom.functions.text import blank_as_null
from starloom.operators.cleaning import ORDER_COLUMNS, order_line_is_valid, product_keys, quarantine_customers, trimmed_order_lines


@F.pandas_udf(T.StringType())
def _composed(texts: pd.Series) -> pd.Series:
    """Accented letters as one character each; Spark has no function for it."""
    return texts.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def _shortened(text: Column) -> Column:
    """A text and all texts that lack one of its characters."""
    cut = F.transform(F.sequence(F.lit(1), F.length(text)),
                      lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1)))
    return F.array_distinct(F.array_append(cut, text))


def _swapped(a: Column, b: Column) -> Column:
    """Whether ``a`` becomes ``b`` when two neighbouring characters change places."""
    return F.exists(F.sequence(F.lit(1), F.length(a)), lambda i: b == F.concat(
        F.substr(a, F.lit(1), i - 1), F.substr(a, i + 1, F.lit(1)), F.substr(a, i, F.lit(1)), F.substr(a, i + 2)))


def closest_names(texts: DataFrame, names: DataFrame) -> DataFrame:
    """Each ``text`` with the ``name`` at most one edit away, ignoring case; texts without one are left out.

    An edit adds, drops or replaces a character or swaps two neighbours.  No edit beats one, then the least
    name wins.  Texts that close have a shortened form in common, so they meet in an equality join.
    """
    known = names.where(F.length("name") > 0).select("name", F.lower(_composed("name")).alias("_b"))
    longest = known.select(F.max(F.length("_b"))).scalar()
    asked = (texts.where(F.length("text") > 0).select("text", F.lower(_composed("text")).alias("_a"))
             .where(F.length("_a") <= longest + 1))
    pairs = (asked.withColumn("_part", F.explode(_shortened(F.col("_a"))))
             .join(known.withColumn("_part", F.explode(_shortened(F.col("_b")))), "_part"))
    edits = (F.when(F.col("_a") == F.col("_b"), 0)
             .when((F.levenshtein("_a", "_b") == 1) | _swapped(F.col("_a"), F.col("_b")), 1))
    return (pairs.withColumn("_edits", edits).where(F.col("_edits").isNotNull())
            .groupBy("text").agg(F.min(F.struct("_edits", "name")).alias("_best"))
            .select("text", F.col("_best.name").alias("name")))


def lost_to_unknown_countries(raw_customers: DataFrame, lookup: DataFrame, customer_dim: DataFrame,
                              raw_lines: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Per unknown country text: customers kept out of the dimension, and their order lines and units.

    Only lines that would count if the customer were known are lost ones.  A customer with several unknown
    countries counts for each; one that a later feed gave a known country is not lost.
    """
    refused = (quarantine_customers(raw_customers, lookup).where(F.col("reason") == "unknown_country")
               .select(blank_as_null("country").alias("country"), blank_as_null("customerid").alias("customerid")).distinct())
    lost = refused.join(customer_dim.select("customerid"), "customerid", "left_anti")
    # Lines are spread by all their columns, so a customer with many of them is never one task.
    lines = (trimmed_order_lines(raw_lines).where(order_line_is_valid())
             .join(lost.select("customerid").distinct(), "customerid", "left_semi")
             .select(*ORDER_COLUMNS).distinct().join(product_keys(products_dim), "stockcode", "left_semi"))
    sales = lines.groupBy("customerid").agg(F.count("*").alias("lines"), F.sum(parse_quantity("quantity")).alias("units"))
    costs = (lost.join(sales, "customerid", "left").groupBy("country")
             .agg(F.count("*").alias("customers"), F.sum("lines").alias("lost_lines"), F.sum("units").alias("lost_units")))
    countries = refused.select("country").distinct()
    meant = closest_names(countries.select(F.col("country").alias("text")), lookup.select(F.col("country").alias("name")))
    return (countries.join(costs, "country", "left")
            .join(meant.select(F.col("text").alias("country"), F.col("name").alias("probable_country")), "country", "left")
            .fillna(0, ["customers", "lost_lines", "lost_units"])
            .select("country", "customers", "lost_lines", "lost_units", "probable_country"))
