"""Reports over the star schema.

Every report aggregates the fact before joining it to a dimension where the
result allows, so joins see one row per customer or product rather than
one per line.  Whole-table figures (a mean price, the newest invoice date)
are scalar subqueries, and whole-table windows run only over small
aggregates such as one row per country or band.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.products import price_band
from starloom.operators.ranking import top_k_dense
from starloom.operators.scd import OPEN_END, current_versions, versions_at
from starloom.sources.sql import query

MONEY = "decimal(18,2)"


def _grand(col: str) -> Column:
    """Total of ``col`` over a small aggregated table, on every row."""
    return F.sum(col).over(Window.partitionBy())


def percent(part: Column | str, total: Column | str) -> Column:
    """``part / total * 100`` to three places, half away from zero; null for a zero total.

    Operands are narrowed to ``decimal(20,2)`` first so the quotient keeps 14
    decimal places and is rounded only once.
    """
    p = F.col(part) if isinstance(part, str) else part
    t = F.col(total) if isinstance(total, str) else total
    return F.round(F.try_divide(p.cast("decimal(20,2)") * 100, t.cast("decimal(20,2)")), 3)


def current_prices(products_dim: DataFrame) -> DataFrame:
    return current_versions(products_dim).select("stockcode", "unitprice")


def line_value(q: str = "quantity", p: str = "unitprice") -> Column:
    return F.col(q) * F.col(p)


# ------------------------------------------------------------- customers

def country_counts(customer_dim: DataFrame) -> DataFrame:
    return customer_dim.groupBy("country").agg(F.count(F.lit(1)).alias("count_of_customers"))


def top_countries(customer_dim: DataFrame, k: int = 10) -> DataFrame:
    """Countries with the most customers, every country tied within the top
    ``k`` distinct counts."""
    return (top_k_dense(country_counts(customer_dim), "count_of_customers", k)
            .select("country", "count_of_customers"))


RANK_COUNTRIES_SQL = """
SELECT country, count(*) AS count_of_customers, dense_rank() OVER (ORDER BY count(*) DESC) AS rank
FROM {customer_dim}
GROUP BY country
"""


def rank_countries(customer_dim: DataFrame) -> DataFrame:
    """Every country with its customer count and dense rank, in SQL.

    The window spans one row per country, a table bounded by the country
    lookup, so ranking it in one task is cheap.
    """
    return query(customer_dim.sparkSession, RANK_COUNTRIES_SQL, customer_dim=customer_dim)


def new_customers_by_month(customer_dim: DataFrame) -> DataFrame:
    return (customer_dim.groupBy(F.trunc("record_insert_date", "month").alias("month"), "country")
            .agg(F.count(F.lit(1)).alias("new_customers")))


# --------------------------------------------------------------- revenue

def customer_revenue(fact: DataFrame, customer_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Units and revenue at current prices per customer, with the country.

    Revenue is the exact sum of quantity times current price, rounded to
    two places half away from zero.
    """
    per_customer = (fact.join(current_prices(products_dim), "stockcode")
                    .groupBy("customerid")
                    .agg(F.sum("quantity").alias("units"),
                         F.round(F.sum(line_value()), 2).cast(MONEY).alias("revenue")))
    return (per_customer.join(customer_dim.select("customerid", "country", "region"), "customerid")
            .select("customerid", "country", "region", "units", "revenue"))


def revenue_by_country(fact: DataFrame, customer_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Revenue per country, the grand total and each country's share.

    Customer revenues are rounded, summed per country and rounded again;
    the total is the rounded sum of the countries; the share is a
    percentage to three places, null when the total is zero.
    """
    per_country = (customer_revenue(fact, customer_dim, products_dim)
                   .groupBy("country").agg(F.round(F.sum("revenue"), 2).alias("rc")))
    total = F.round(_grand("rc"), 2)
    return (per_country.withColumn("total", total)
            .select("country",
                    F.col("rc").cast("double").alias("revenue_contribution"),
                    F.col("total").cast("double").alias("total_revenue"),
                    percent("rc", "total").cast("double").alias("contribution_percentage")))


def revenue_by_region(fact: DataFrame, customer_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    per_region = (customer_revenue(fact, customer_dim, products_dim)
                  .groupBy("region")
                  .agg(F.count(F.lit(1)).alias("customers"),
                       F.round(F.sum("revenue"), 2).cast(MONEY).alias("revenue")))
    return per_region.withColumn("share", percent(F.col("revenue"), _grand("revenue")).cast("double"))


def priced_lines(fact: DataFrame, customer_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Fact rows with the current price and the customer's country."""
    return (fact.join(current_prices(products_dim), "stockcode")
            .join(customer_dim.select("customerid", "country"), "customerid"))


def monthly_revenue_by_country(fact: DataFrame, customer_dim: DataFrame,
                               products_dim: DataFrame) -> DataFrame:
    dated = fact.where(F.col("invoicedate").isNotNull())
    return (priced_lines(dated, customer_dim, products_dim)
            .groupBy(F.trunc("invoicedate", "month").alias("month"), "country")
            .agg(F.sum("quantity").alias("units"),
                 F.round(F.sum(line_value()), 2).cast(MONEY).alias("revenue")))


def revenue_at_invoice_price(fact: DataFrame, customer_dim: DataFrame,
                             products_dim: DataFrame) -> DataFrame:
    """Revenue per country at the price in force on each invoice's date.

    An equi-join on the stock code with a residual date-range condition;
    each product has one version per change, so the join stays narrow.
    """
    f = fact.where(F.col("invoicedate").isNotNull()).withColumn("_d", F.to_date("invoicedate"))
    v = products_dim.select("stockcode", "unitprice", "eff_start_date", "eff_end_date")
    priced = f.join(v, (f.stockcode == v.stockcode) & (v.eff_start_date <= f._d)
                    & (f._d < v.eff_end_date)).select(f.customerid, f.quantity, v.unitprice)
    return (priced.join(customer_dim.select("customerid", "country"), "customerid")
            .groupBy("country")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                 F.round(F.sum(line_value()), 2).cast(MONEY).alias("revenue")))


def invoice_totals(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    return (fact.join(current_prices(products_dim), "stockcode")
            .groupBy("invoiceno", "customerid")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                 F.round(F.sum(line_value()), 2).cast(MONEY).alias("value"),
                 F.max("invoicedate").alias("invoice_time")))


# ------------------------------------------------------------ price bands

def product_price_bands(products_dim: DataFrame) -> DataFrame:
    """Current products with the rounded mean current price and their band."""
    cur = current_prices(products_dim)
    mean = cur.select(F.round(F.avg("unitprice"), 2).cast(MONEY)).scalar()
    return (cur.withColumn("avg_unit_price", mean)
            .withColumn("product_group", price_band("unitprice", "avg_unit_price")))


def sales_by_price_band(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Units sold by products above, at and below the mean current price.

    Unsold products keep their band; a band with no sales has null sales.
    """
    units = fact.groupBy("stockcode").agg(F.sum("quantity").alias("units"))
    banded = product_price_bands(products_dim).join(units, "stockcode", "left")
    per_band = (banded.groupBy("product_group")
                .agg(F.first("avg_unit_price").alias("avg_unit_price"),
                     F.sum("units").alias("sales_by_product_group")))
    return per_band.select(
        "product_group",
        F.col("avg_unit_price").cast("double").alias("avg_unit_price"),
        _grand("sales_by_product_group").alias("total_sales"),
        "sales_by_product_group")


def monthly_units_by_band(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    bands = product_price_bands(products_dim).select("stockcode", "product_group")
    per_product_month = (fact.where(F.col("invoicedate").isNotNull())
                         .groupBy(F.trunc("invoicedate", "month").alias("month"), "stockcode")
                         .agg(F.sum("quantity").alias("units")))
    return (per_product_month.join(bands, "stockcode")
            .groupBy("month", "product_group").agg(F.sum("units").alias("units")))


# ---------------------------------------------------------- price changes

def product_month_sales(fact: DataFrame) -> DataFrame:
    """Units and latest invoice time per product and invoice month.

    One row per product and month, far smaller than the fact, so reports that
    need the newest invoice date and what sold around it read this instead.
    """
    return (fact.where(F.col("invoicedate").isNotNull())
            .groupBy("stockcode", F.trunc("invoicedate", "month").alias("month"))
            .agg(F.sum("quantity").alias("units"), F.max("invoicedate").alias("last_invoice")))


def newest_invoice_date(monthly: DataFrame) -> Column:
    """The date of the newest invoice time, as a scalar subquery."""
    return monthly.select(F.to_date(F.max("last_invoice"))).scalar()


def latest_month_products(monthly: DataFrame) -> DataFrame:
    """Products sold in the calendar month of the newest invoice, from
    ``product_month_sales``."""
    m = newest_invoice_date(monthly)
    return (monthly.where(F.col("month") == F.trunc(m, "month"))
            .select("stockcode", m.alias("max_date"), "units"))


def top_price_changes(monthly: DataFrame, products_dim: DataFrame, k: int = 3) -> DataFrame:
    """The price-change report as first written: current minus last closed
    price for products sold in the latest month, largest first.

    Rises rank first; a product with no matching old version counts its
    whole price.  ``monthly`` is ``product_month_sales`` of the fact.
    """
    m = newest_invoice_date(monthly)
    sold = latest_month_products(monthly).select("stockcode")
    v = (products_dim.join(sold, "stockcode", "left_semi")
         .where(((F.col("eff_start_date") <= m) & (m <= F.col("eff_end_date")))
                | (F.col("eff_end_date") == F.lit(OPEN_END))))
    cur = current_versions(v).select("stockcode", "description", F.col("unitprice").alias("_cur"))
    closed = v.where(F.col("eff_end_date") != F.lit(OPEN_END))
    last_end = closed.select(F.max("eff_end_date")).scalar()
    old = (closed.where(F.col("eff_end_date") == last_end)
           .select("stockcode", "description", F.col("unitprice").alias("_old")))
    diff = (cur.join(old, ["stockcode", "description"], "left")
            .select("stockcode", "description",
                    (F.col("_cur") - F.coalesce("_old", F.lit(0))).cast("double").alias("drop_diff")))
    return top_k_dense(diff, "drop_diff", k).select("rank", "stockcode", "description", "drop_diff")


def top_price_drops(monthly: DataFrame, products_dim: DataFrame, k: int = 3) -> DataFrame:
    """The price-drop report as documented: for products sold in the latest
    month, the price in force on the newest invoice date minus the current
    price, real drops only, largest first.  ``monthly`` is
    ``product_month_sales`` of the fact."""
    m = newest_invoice_date(monthly)
    sold = latest_month_products(monthly).select("stockcode")
    v = products_dim.join(sold, "stockcode", "left_semi")
    then = versions_at(v, m).select("stockcode", F.col("unitprice").alias("_then"))
    now = current_versions(v).select("stockcode", "description", F.col("unitprice").alias("_now"))
    diff = (now.join(then, "stockcode")
            .select("stockcode", "description",
                    (F.col("_then") - F.col("_now")).cast("double").alias("drop_diff"))
            .where(F.col("drop_diff") > 0))
    return top_k_dense(diff, "drop_diff", k).select("rank", "stockcode", "description", "drop_diff")


def price_history(products_dim: DataFrame) -> DataFrame:
    """Each version beside the previous version's price and the change."""
    w = Window.partitionBy("stockcode").orderBy("eff_start_date")
    return (products_dim.select("stockcode", "description", "unitprice", "eff_start_date", "eff_end_date")
            .withColumn("previous_unitprice", F.lag("unitprice").over(w))
            .withColumn("price_change", (F.col("unitprice") - F.col("previous_unitprice")).cast("decimal(18,4)")))


def price_volatility(products_dim: DataFrame) -> DataFrame:
    """Per product: versions, how many changed the price, the price range,
    and the first and current prices."""
    h = price_history(products_dim)
    return (h.groupBy("stockcode")
            .agg(F.count(F.lit(1)).alias("versions"),
                 F.count(F.when(F.col("price_change") != 0, 1)).alias("price_changes"),
                 F.min("unitprice").alias("min_price"), F.max("unitprice").alias("max_price"),
                 F.min_by("unitprice", "eff_start_date").alias("first_price"),
                 F.max_by("unitprice", "eff_start_date").alias("current_price")))


def price_changes_by_month(products_dim: DataFrame) -> DataFrame:
    h = price_history(products_dim).where(F.col("previous_unitprice").isNotNull())
    return (h.groupBy(F.trunc("eff_start_date", "month").alias("month"))
            .agg(F.count(F.when(F.col("price_change") > 0, 1)).alias("rises"),
                 F.count(F.when(F.col("price_change") < 0, 1)).alias("drops"),
                 F.count(F.when(F.col("price_change") == 0, 1)).alias("same_price")))


# --------------------------------------------------------------- products

def product_sales_summary(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    per_product = (fact.groupBy("stockcode")
                   .agg(F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("lines"),
                        F.count_distinct("invoiceno").alias("invoices"),
                        F.count_distinct("customerid").alias("buyers")))
    cur = current_versions(products_dim).select("stockcode", "description")
    return (cur.join(per_product, "stockcode", "left")
            .select("stockcode", "description",
                    *(F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("units", "lines", "invoices", "buyers"))))


def products_never_sold(fact: DataFrame, products_dim: DataFrame) -> DataFrame:
    return (current_versions(products_dim)
            .join(fact.select("stockcode"), "stockcode", "left_anti")
            .select("stockcode", "description", "unitprice"))


def units_by_category(fact: DataFrame, categories: DataFrame) -> DataFrame:
    units = fact.groupBy("stockcode").agg(F.sum("quantity").alias("units"))
    return (categories.join(units, "stockcode", "left")
            .groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units")))


def category_price_stats(categories: DataFrame) -> DataFrame:
    return (categories.groupBy("product_category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.min("unitprice").alias("min_price"),
                 F.avg("unitprice").cast("double").alias("avg_price"),
                 F.max("unitprice").alias("max_price")))


def family_sales(fact: DataFrame, categories: DataFrame, products_dim: DataFrame) -> DataFrame:
    per_product = (fact.join(current_prices(products_dim), "stockcode")
                   .groupBy("stockcode")
                   .agg(F.sum("quantity").alias("units"), F.sum(line_value()).alias("_value")))
    return (categories.select("stockcode", "product_code")
            .join(per_product, "stockcode", "left")
            .groupBy("product_code")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.coalesce(F.sum("units"), F.lit(0)).cast("bigint").alias("units"),
                 F.coalesce(F.round(F.sum("_value"), 2), F.lit(0)).cast(MONEY).alias("revenue")))


def top_products_by_country(fact: DataFrame, customer_dim: DataFrame, k: int = 3) -> DataFrame:
    per_customer_product = fact.groupBy("customerid", "stockcode").agg(F.sum("quantity").alias("q"))
    per_country = (per_customer_product.join(customer_dim.select("customerid", "country"), "customerid")
                   .groupBy("country", "stockcode").agg(F.sum("q").alias("units")))
    return top_k_dense(per_country, "units", k, by=["country"]).select("country", "stockcode", "units", "rank")


# ---------------------------------------------------------------- orders

def customer_purchase_summary(fact: DataFrame) -> DataFrame:
    return (fact.groupBy("customerid")
            .agg(F.count_distinct("invoiceno").alias("invoices"),
                 F.count(F.lit(1)).alias("lines"),
                 F.sum("quantity").alias("units"),
                 F.min("invoicedate").alias("first_invoice"),
                 F.max("invoicedate").alias("last_invoice")))


def invoice_size_distribution(fact: DataFrame) -> DataFrame:
    per_invoice = fact.groupBy("invoiceno").agg(F.count(F.lit(1)).alias("lines"),
                                                F.sum("quantity").alias("units"))
    return (per_invoice.groupBy("lines")
            .agg(F.count(F.lit(1)).alias("invoices"), F.sum("units").alias("units")))

