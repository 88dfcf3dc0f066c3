"""Fact merges and reports on made-up star-schema rows."""

import datetime as dt
from decimal import Decimal

from starloom import schemas
from starloom.operators import reports
from starloom.operators.facts import fact_rows, lines_by_month, merge_order_facts, new_lines
from starloom.operators.scd import OPEN_END
from tests.conftest import rows

LINES = "invoiceno string, stockcode string, quantity bigint, invoicedate string, customerid string"


def test_fact_rows_parse_then_take_latest(spark):
    lines = spark.createDataFrame([("1", "A", 2, "9/30/2011 8:05", "7"), ("1", "A", 3, "10/1/2011 9:00", "7"),
                                   ("2", "A", 1, "2/30/2011 9:00", "7"), ("3", "A", 1, None, "7")], LINES)
    assert rows(fact_rows(lines)) == [("1", "A", "7", 5, dt.datetime(2011, 10, 1, 9, 0)),
                                      ("2", "A", "7", 1, None), ("3", "A", "7", 1, None)]


def test_merge_replay_and_grouping(spark):
    a = spark.createDataFrame([("1", "A", 2, "1/1/2025 8:00", "7"), ("1", "B", 1, None, "7")], LINES)
    b = spark.createDataFrame([("1", "A", 3, "1/2/2025 8:00", "7"), ("1", "B", 1, None, "7")], LINES)
    empty_fact = spark.createDataFrame([], schemas.ORDERS_FACT)
    empty_lines = spark.createDataFrame([], LINES)
    f1 = merge_order_facts(empty_fact, new_lines(a, empty_lines))
    f2 = merge_order_facts(f1, new_lines(b, a))
    f3 = merge_order_facts(f2, new_lines(a.unionByName(b), a.unionByName(b)))
    once = fact_rows(a.unionByName(b).distinct())
    assert rows(f2) == rows(once) == rows(f3)
    assert rows(f2, "stockcode", "quantity") == [("A", 5), ("B", 1)]


def star(spark):
    fact = spark.createDataFrame(
        [("1", "A", "c1", 2, dt.datetime(2025, 7, 3, 10)), ("2", "B", "c2", 4, dt.datetime(2025, 7, 20, 10)),
         ("3", "C", "c2", 6, dt.datetime(2025, 7, 1, 9)), ("4", "A", "c3", 1, None)],
        schemas.ORDERS_FACT)
    dim = spark.createDataFrame(
        [("c1", "France", "FRA", "Europe", dt.date(2025, 1, 1), dt.date(2025, 1, 1)),
         ("c2", "Spain", "ESP", "Europe", dt.date(2025, 1, 1), dt.date(2025, 1, 1))], schemas.CUSTOMER_DIM)
    products = spark.createDataFrame(
        [("A", "JAR", Decimal("5"), dt.date(2025, 1, 1), dt.date(2025, 8, 1)),
         ("A", "JAR", Decimal("3"), dt.date(2025, 8, 1), OPEN_END),
         ("B", "CUP", Decimal("2"), dt.date(2025, 1, 1), dt.date(2025, 8, 1)),
         ("B", "CUP", Decimal("3"), dt.date(2025, 8, 1), OPEN_END),
         ("C", "PLATE", Decimal("4"), dt.date(2025, 1, 1), OPEN_END)], schemas.PRODUCT_HISTORY)
    return fact, dim, products


def test_revenue_uses_current_price(spark):
    fact, dim, products = star(spark)
    out = reports.revenue_by_country(fact, dim, products)
    assert rows(out) == [("France", 6.0, 42.0, 14.286), ("Spain", 36.0, 42.0, 85.714)]


def test_price_bands(spark):
    fact, _, products = star(spark)
    out = reports.sales_by_price_band(fact, products)
    assert rows(out) == [("Above avg value product", 3.33, 13, 6),
                         ("Below avg value product", 3.33, 13, 7)]


def test_price_change_reports_differ(spark):
    fact, _, products = star(spark)
    monthly = reports.product_month_sales(fact)
    changes = reports.top_price_changes(monthly, products)
    assert rows(changes, "stockcode", "drop_diff", "rank") == [("A", -2.0, 3), ("B", 1.0, 2), ("C", 4.0, 1)]
    drops = reports.top_price_drops(monthly, products)
    assert rows(drops, "stockcode", "drop_diff", "rank") == [("A", 2.0, 1)]


def test_merge_shuffles_rows_once(spark):
    stored = spark.createDataFrame([("A", "11111", "1", 2, None)], schemas.ORDERS_FACT)
    lines = spark.createDataFrame([("A", "11111", 3, "1/1/2025 8:00", "1")], schemas.ORDER_LINES)
    merged = merge_order_facts(stored, lines)
    assert merged._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert [r.quantity for r in merged.collect()] == [5]


def test_lines_by_month_parses_each_time_text_once(spark):
    times = ["1/2/2025 8:05", "1/2/2025 8:05", "01/31/2025 23:59", "2/1/2025 0:00", "2/30/2025 8:00", None]
    months = lines_by_month(spark.createDataFrame([(t,) for t in times], "invoicedate string"))
    assert rows(months, "month", "lines") == [(dt.date(2025, 1, 1), 3), (dt.date(2025, 2, 1), 1), (None, 2)]
    plan = months._jdf.queryExecution().optimizedPlan().toString()
    per_line = plan.rpartition("Aggregate")[2].partition("\n")[2]
    assert "RLIKE" in plan and per_line and "RLIKE" not in per_line
