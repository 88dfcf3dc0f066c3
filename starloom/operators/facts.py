"""The order-line fact: one row per invoice, product and customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.dates import parse_invoice_time
from starloom.operators.cleaning import ORDER_COLUMNS
from starloom.operators.joins import null_safe_keys

FACT_KEY = ("invoiceno", "stockcode", "customerid")
FACT_COLUMNS = (*FACT_KEY, "quantity", "invoicedate")


def fact_rows(lines: DataFrame) -> DataFrame:
    """Collapse distinct validated lines to fact rows.

    Per (invoiceno, stockcode, customerid) the quantity is summed and the
    invoice time is the latest parsed ``M/d/yyyy H:mm`` time, null if none
    parsed; lines whose time does not parse still count.
    """
    return (lines.withColumn("_t", parse_invoice_time("invoicedate"))
            .groupBy(*FACT_KEY)
            .agg(F.sum("quantity").alias("quantity"), F.max("_t").alias("invoicedate")))


def new_lines(batch_lines: DataFrame, stored_lines: DataFrame) -> DataFrame:
    """Distinct batch lines not already stored (nulls compare equal)."""
    b = batch_lines.select(*ORDER_COLUMNS).distinct()
    s = stored_lines.select(*ORDER_COLUMNS)
    return b.join(s, null_safe_keys(b, s, ORDER_COLUMNS), "left_anti")


def lines_by_month(lines: DataFrame) -> DataFrame:
    """Lines per invoice ``month``, null for times that do not parse.

    Many lines share a time, so each distinct text is parsed rather than each line.
    """
    month = F.trunc(parse_invoice_time("invoicedate"), "month").alias("month")
    return lines.groupBy("invoicedate").agg(F.count("*").alias("lines")).groupBy(month).agg(F.sum("lines").alias("lines"))


def merge_order_facts(stored_fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Fold new distinct lines into the stored fact.

    Sums and maxima merge, so the result does not depend on how lines are
    grouped into batches; passing only lines not yet loaded (``new_lines``)
    makes a replay change nothing.
    """
    add = lines.withColumn("invoicedate", parse_invoice_time("invoicedate"))
    both = stored_fact.select(*FACT_COLUMNS).unionByName(add.select(*FACT_COLUMNS))
    return (both.groupBy(*FACT_KEY)
            .agg(F.sum("quantity").alias("quantity"), F.max("invoicedate").alias("invoicedate"))
            .select(*FACT_COLUMNS))


def fact_changes(stored_fact: DataFrame, lines: DataFrame) -> DataFrame:
    """Fact rows that each day of new lines adds or changes, beside the values they had before.

    ``lines`` are typed lines not yet stored, each with its ``load_date``.  Any number of days is
    taken at once, with the result of loading them one by one after what is stored.
    """
    added = lines.select(*FACT_KEY, "load_date", "quantity", parse_invoice_time("invoicedate").alias("invoicedate"))
    stored = stored_fact.select(*FACT_KEY, F.lit(None).cast("date").alias("load_date"), "quantity", "invoicedate")
    # Rows are spread by the key once; the sums by day and the windows both keep this partitioning.
    by_day = (stored.unionByName(added).repartition(*FACT_KEY).groupBy(*FACT_KEY, "load_date")
              .agg(F.sum("quantity").alias("quantity"), F.max("invoicedate").alias("invoicedate")))
    days = Window.partitionBy(*FACT_KEY).orderBy(F.col("load_date").asc_nulls_first())
    so_far = days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    rows = by_day.select(
        "load_date", *FACT_KEY,
        F.when(F.count(F.lit(1)).over(earlier) == 0, "insert").otherwise("update").alias("change"),
        F.sum("quantity").over(so_far).alias("quantity"), F.max("invoicedate").over(so_far).alias("invoicedate"),
        F.sum("quantity").over(earlier).alias("previous_quantity"), F.max("invoicedate").over(earlier).alias("previous_invoicedate"))
    return rows.where(F.col("load_date").isNotNull())
