"""Bronze to silver: validation, survivorship and key checks for the three feeds.

Every rule is a filter, an aggregate or a semi join, so the work spreads over
the cluster by key and hot keys are absorbed by partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.numbers import parse_price, parse_quantity
from starloom.functions.text import (
    COUNTRY_ALIASES,
    blank_as_null,
    clean_description,
    is_upper_text,
    map_aliases,
)
from starloom.operators.scd import current_versions

ORDER_COLUMNS = ("invoiceno", "stockcode", "quantity", "invoicedate", "customerid")
CUSTOMER_SILVER = ("feed_date", "customerid", "country", "country_code", "region")
PRODUCT_SILVER = ("feed_date", "stockcode", "description", "unitprice")

# Loose stock code rule: five consecutive digits anywhere in the code.
LOOSE_CODE = "[0-9]{5}"
# Strict stock code rule: exactly five digits and an optional capital letter.
STRICT_CODE = r"^[0-9]{5}[A-Z]?\z"


# ---------------------------------------------------------------- customers

def country_keys(lookup: DataFrame) -> DataFrame:
    """The lookup with one row per country name (smallest code on a clash)."""
    return (lookup.where(F.col("country").isNotNull())
           .groupBy("country")
           .agg(F.min(F.struct("country_code", "region")).alias("_c"))
           .select("country", "_c.country_code", "_c.region"))


def _trimmed_customers(raw: DataFrame) -> DataFrame:
    return raw.select(
        "feed_date",
        blank_as_null("customerid").alias("customerid"),
        blank_as_null("country").alias("country"),
    )


def _best_country(trimmed: DataFrame, id_pattern: str | None) -> DataFrame:
    ok = trimmed.where(F.col("customerid").isNotNull() & F.col("country").isNotNull())
    if id_pattern:
        ok = ok.where(F.col("customerid").rlike(id_pattern))
    return ok.groupBy("feed_date", "customerid").agg(F.max("country").alias("country"))


def clean_customers(raw: DataFrame, lookup: DataFrame,
                    aliases: dict[str, str] = COUNTRY_ALIASES,
                    id_pattern: str | None = None) -> DataFrame:
    """Silver customers: one row per (feed_date, customerid) that survives.

    Ids and countries are trimmed (blank is null) and required.  Per id and
    day the greatest country text wins, before aliasing; then aliases are
    mapped and the country must be a lookup name exactly, which adds its code
    and region.  ``id_pattern`` optionally restricts ids.
    """
    best = _best_country(_trimmed_customers(raw), id_pattern)
    named = best.withColumn("country", map_aliases("country", aliases))
    return named.join(country_keys(lookup), "country", "inner").select(*CUSTOMER_SILVER)


def quarantine_customers(raw: DataFrame, lookup: DataFrame,
                         aliases: dict[str, str] = COUNTRY_ALIASES) -> DataFrame:
    """Raw customer rows that never reach silver, with the first reason.

    One row per distinct raw (feed_date, customerid, country) with ``reason``
    and ``rows``, the raw row count.
    """
    t = raw.select("feed_date", "customerid", "country",
                   blank_as_null("customerid").alias("_id"),
                   blank_as_null("country").alias("_country"))
    best = (_best_country(t.select("feed_date", F.col("_id").alias("customerid"),
                                   F.col("_country").alias("country")), None)
            .withColumn("_mapped", map_aliases("country", aliases)))
    known = country_keys(lookup).select(F.col("country").alias("_mapped"), F.lit(True).alias("_known"))
    best = (best.join(known, "_mapped", "left")
            .select("feed_date", F.col("customerid").alias("_id"),
                    F.col("country").alias("_best"), "_known"))
    j = t.join(best, ["feed_date", "_id"], "left")
    reason = (F.when(F.col("_id").isNull(), "missing_id")
              .when(F.col("_country").isNull(), "missing_country")
              .when(F.col("_country") < F.col("_best"), "lost_to_greater_country")
              .when(F.col("_known").isNull(), "unknown_country"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .groupBy("feed_date", "customerid", "country", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


# ----------------------------------------------------------------- products

def product_reason(strict_codes: bool = False) -> Column:
    """The first product rule a raw row fails, or null if it passes."""
    code = F.trim(F.col("stockcode"))
    price = parse_price("unitprice")
    code_ok = code.rlike(STRICT_CODE) if strict_codes else code.rlike(LOOSE_CODE)
    return (F.when(F.col("stockcode").isNull() | F.col("description").isNull()
                   | F.col("unitprice").isNull(), "missing_field")
            .when(~code_ok, "bad_code")
            .when(~is_upper_text("description"), "bad_description")
            .when(price.isNull(), "bad_price")
            .when(price <= 0, "non_positive_price"))


def clean_products(raw: DataFrame, strict_codes: bool = False) -> DataFrame:
    """Silver products: one row per (feed_date, stockcode).

    Rows must have a code with five consecutive digits (with
    ``strict_codes``: exactly five digits and an optional capital), an
    upper-case description and a positive decimal price.  Text is cleaned
    before ranking.  Per day and description the greatest code wins; then per
    day and code the smallest description, then the smallest price.  Columns
    a feed adds beyond the known ones ride along with the winning row.
    """
    known = ("feed_date", "stockcode", "description", "unitprice")
    extra = [c for c in raw.columns if c not in known]
    valid = (raw.where(product_reason(strict_codes).isNull())
             .select("feed_date",
                     F.trim("stockcode").alias("stockcode"),
                     clean_description("description").alias("description"),
                     parse_price("unitprice").alias("unitprice"),
                     *extra)
             .distinct())
    top = valid.groupBy("feed_date", "description").agg(F.max("stockcode").alias("stockcode"))
    kept = valid.join(top, ["feed_date", "description", "stockcode"], "left_semi")
    return (kept.groupBy("feed_date", "stockcode")
            .agg(F.min(F.struct("description", "unitprice", *extra)).alias("_b"))
            .select("feed_date", "stockcode", "_b.*"))


def quarantine_products(raw: DataFrame) -> DataFrame:
    """Raw product rows failing validation, one row per distinct raw row,
    with the first failed rule and the raw row count."""
    return (raw.withColumn("reason", product_reason(False))
            .where(F.col("reason").isNotNull())
            .groupBy("feed_date", "stockcode", "description", "unitprice", "reason")
            .agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------------------- orders

def trimmed_order_lines(raw: DataFrame) -> DataFrame:
    """The five feed columns trimmed, blank as null, plus ``batch_hour``."""
    return raw.select(*(blank_as_null(c).alias(c) for c in ORDER_COLUMNS), "batch_hour")


def order_line_is_valid() -> Column:
    """A customer is present and the quantity is a positive whole number."""
    q = parse_quantity("quantity")
    return F.col("customerid").isNotNull() & q.isNotNull() & (q > 0)


def customer_keys(customer_dim: DataFrame) -> DataFrame:
    """Known customer ids.

    The key checks carry no hint: adaptive execution measures the key set
    at run time and broadcasts it only below the broadcast threshold,
    keeping a shuffle join (with skew splitting) for larger dimensions.
    """
    return customer_dim.select("customerid")


def product_keys(products_dim: DataFrame) -> DataFrame:
    """Stock codes with an open version."""
    return current_versions(products_dim).select("stockcode")


def observed(obs: Observation) -> dict:
    """Observed metrics, or nothing when the observed step never ran
    (the optimizer drops steps over provably empty inputs)."""
    try:
        return obs.get
    except Exception:
        return {}


@dataclass
class OrderCleaning:
    """The silver order load: distinct valid lines, the collapsed silver
    table, and optional row-count observations per step."""

    lines: DataFrame
    collapsed: DataFrame
    observations: list[tuple[str, Observation]] = field(default_factory=list)

    def stage_counts(self) -> list[tuple[int, str, int]]:
        """(stage_order, stage, row_count), read after an action ran the load."""
        return [(i + 1, name, int(observed(obs).get("rows") or 0)) for i, (name, obs) in enumerate(self.observations)]


STAGES = ("input", "valid_quantity_and_customer", "distinct",
          "known_customer", "known_product", "collapsed")


def clean_order_lines(raw: DataFrame, customer_dim: DataFrame, products_dim: DataFrame,
                      observe: bool = False) -> OrderCleaning:
    """Validate order lines, drop exact repeats and check keys.

    Text is trimmed (blank as null); a line needs a customer and a positive
    whole quantity.  Lines equal in the five feed columns count once whatever
    their arrival hour.  The customer must be in the customer dimension and
    the stock code must have an open product version (semi joins, so
    repeated dimension keys never multiply lines).  ``collapsed`` sums
    quantity per (invoiceno, stockcode, invoicedate, customerid).
    """
    observations: list[tuple[str, Observation]] = []

    def stage(df: DataFrame, name: str) -> DataFrame:
        if not observe:
            return df
        obs = Observation(name)
        observations.append((name, obs))
        return df.observe(obs, F.count(F.lit(1)).alias("rows"))

    t = stage(trimmed_order_lines(raw), STAGES[0])
    valid = stage(t.where(order_line_is_valid()), STAGES[1])
    # Lines are spread by all three keys of the fact, so one large customer or product is
    # never one task; both aggregates below keep this partitioning.
    spread = valid.select(*ORDER_COLUMNS).repartition("invoiceno", "stockcode", "customerid")
    distinct = stage(spread.distinct(), STAGES[2])
    known_c = stage(distinct.join(customer_keys(customer_dim), "customerid", "left_semi"), STAGES[3])
    known_p = stage(known_c.join(product_keys(products_dim), "stockcode", "left_semi"), STAGES[4])
    lines = known_p.select("invoiceno", "stockcode",
                           parse_quantity("quantity").alias("quantity"),
                           "invoicedate", "customerid")
    collapsed = stage(
        lines.groupBy("invoiceno", "stockcode", "invoicedate", "customerid")
        .agg(F.sum("quantity").alias("quantity")),
        STAGES[5])
    return OrderCleaning(lines, collapsed, observations)


def first_arrivals(raw: DataFrame, customer_dim: DataFrame, products_dim: DataFrame) -> DataFrame:
    """Distinct order lines that pass every check, as text, each with the day it first arrived (``load_date``)."""
    lines = (trimmed_order_lines(raw).where(order_line_is_valid())
             .groupBy(*ORDER_COLUMNS).agg(F.to_date(F.min("batch_hour")).alias("load_date")))
    return (lines.join(customer_keys(customer_dim), "customerid", "left_semi")
            .join(product_keys(products_dim), "stockcode", "left_semi").select(*ORDER_COLUMNS, "load_date"))


def quarantine_order_lines(raw: DataFrame, customer_dim: DataFrame,
                           products_dim: DataFrame) -> DataFrame:
    """Trimmed order lines failing a check, one row per distinct trimmed line,
    with the first failed check and the raw row count."""
    t = trimmed_order_lines(raw).drop("batch_hour")
    q = parse_quantity("quantity")
    cust = customer_keys(customer_dim).distinct().select("customerid", F.lit(True).alias("_kc"))
    prod = product_keys(products_dim).distinct().select("stockcode", F.lit(True).alias("_kp"))
    counted = t.groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("rows"))
    j = counted.join(cust, "customerid", "left").join(prod, "stockcode", "left")
    reason = (F.when(F.col("customerid").isNull(), "missing_customer")
              .when(q.isNull(), "bad_quantity")
              .when(q <= 0, "non_positive_quantity")
              .when(F.col("_kc").isNull(), "unknown_customer")
              .when(F.col("_kp").isNull(), "unknown_product"))
    return (j.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(*ORDER_COLUMNS, "reason", "rows"))


def shared_invoices(raw: DataFrame) -> DataFrame:
    """Invoices whose raw lines carry two or more distinct customers.

    ``customers`` is that number and ``lines`` the invoice's raw rows,
    repeats and lines without a customer included.
    """
    t = raw.select(blank_as_null("invoiceno").alias("invoiceno"),
                   blank_as_null("customerid").alias("customerid"))
    per_pair = t.groupBy("invoiceno", "customerid").agg(F.count(F.lit(1)).alias("_n"))
    return (per_pair.groupBy("invoiceno")
            .agg(F.count("customerid").alias("customers"), F.sum("_n").alias("lines"))
            .where(F.col("customers") >= 2))


def drop_shared_invoices(silver: DataFrame, raw: DataFrame) -> DataFrame:
    """Remove every line of an invoice recorded under more than one customer."""
    shared = shared_invoices(raw).select("invoiceno")
    return silver.join(shared, "invoiceno", "left_anti")
