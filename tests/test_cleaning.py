"""Cleaning rules on small made-up feeds (ids, names and prices are invented)."""

import datetime as dt
from decimal import Decimal

import pytest

from starloom.operators import cleaning
from starloom.plans import silver
from tests.conftest import rows

D1 = dt.date(2025, 1, 1)
D2 = dt.date(2025, 1, 2)


@pytest.fixture()
def lookup(spark):
    return spark.createDataFrame(
        [("Denmark", "DNK", "Europe"), ("Belgium", "BEL", "Europe"), ("Ireland", "IRL", "Europe"),
         ("United States", "USA", "North America"), ("South Africa", "ZAF", "Africa"),
         ("France", "FRA", "Europe"), ("Spain", "ESP", "Europe"), ("Curaçao", "CUW", None)],
        "country string, country_code string, region string")


def customers(spark, data):
    return spark.createDataFrame([(i, c, d) for i, c, d in data], "customerid string, country string, feed_date date")


def test_greatest_country_wins(spark, lookup):
    out = cleaning.clean_customers(customers(spark, [("70011", "France", D1), ("70011", "Spain", D1)]), lookup)
    assert rows(out, "customerid", "country", "country_code") == [("70011", "Spain", "ESP")]


def test_aliases_and_non_countries(spark, lookup):
    raw = customers(spark, [("1", "EIRE", D1), ("2", "USA", D1), ("3", "RSA", D1),
                            ("4", "Unspecified", D1), ("5", "European Community", D1),
                            ("6", "Channel Islands", D1)])
    out = cleaning.clean_customers(raw, lookup)
    assert rows(out, "customerid", "country") == [("1", "Ireland"), ("2", "United States"), ("3", "South Africa")]


def test_padding_repeats_and_ranking_before_lookup(spark, lookup):
    raw = customers(spark, [("1", "France", D1), ("1", "France", D1), (" 1 ", " Spain", D1),
                            ("2", "France", D1), ("2", "Unspecified", D1),
                            ("", "France", D1), (None, "France", D1), ("7", "  ", D1),
                            ("abc", "France", D1), ("8", "france", D1)])
    out = cleaning.clean_customers(raw, lookup)
    assert rows(out, "customerid", "country") == [("1", "Spain"), ("abc", "France")]
    strict = cleaning.clean_customers(raw, lookup, id_pattern="^[0-9]+$")
    assert rows(strict, "customerid", "country") == [("1", "Spain")]


def test_each_day_is_cleaned_separately(spark, lookup):
    raw = customers(spark, [("1", "France", D1), ("1", "Spain", D2), ("1", "Belgium", D2)])
    out = cleaning.clean_customers(raw, lookup)
    assert rows(out, "feed_date", "customerid", "country") == [(D1, "1", "France"), (D2, "1", "Spain")]


def test_unicode_forms_are_not_normalised(spark, lookup):
    decomposed = "Curaçao"
    raw = customers(spark, [("1", "Curaçao", D1), ("2", decomposed, D1)])
    out = cleaning.clean_customers(raw, lookup)
    assert rows(out, "customerid", "region") == [("1", None)]


def test_customer_quarantine_reasons(spark, lookup):
    raw = customers(spark, [(None, "France", D1), ("1", " ", D1), ("2", "France", D1), ("2", "Spain", D1),
                            ("3", "Unspecified", D1), ("4", "France", D1), (" 4", "France ", D1)])
    out = cleaning.quarantine_customers(raw, lookup)
    assert rows(out, "customerid", "country", "reason", "rows") == [
        (None, "France", "missing_id", 1), ("1", " ", "missing_country", 1),
        ("2", "France", "lost_to_greater_country", 1), ("3", "Unspecified", "unknown_country", 1)]


def products(spark, data):
    return spark.createDataFrame([(c, d, p, D1) for c, d, p in data],
                                 "stockcode string, description string, unitprice string, feed_date date")


def test_product_examples(spark):
    raw = products(spark, [
        ("60001", "OAK STOOL", "7.10"), ("60001", None, "7.00"),
        ("60012A", "GREEN WOOL HAT", "3.20"), ("60014A", "GREEN WOOL HAT", "3.40"),
        ("60020", "COPPER KETTLE", "9.05"), ("60020", "COPPER LAMP", "8.31")])
    out = cleaning.clean_products(raw)
    assert rows(out, "stockcode", "description", "unitprice") == [
        ("60001", "OAK STOOL", Decimal("7.1000")),
        ("60014A", "GREEN WOOL HAT", Decimal("3.4000")),
        ("60020", "COPPER KETTLE", Decimal("9.0500"))]


def test_product_codes_loose_and_strict(spark):
    raw = products(spark, [("POST", "POSTAGE", "1"), ("1234", "A", "1"), ("X12345Y", "B", "1"),
                           ("12345b", "C", "1"), (" 12345 ", "D", "1"), ("54321A", "E", "1")])
    assert rows(cleaning.clean_products(raw), "stockcode") == [("12345",), ("12345b",), ("54321A",), ("X12345Y",)]
    assert rows(cleaning.clean_products(raw, strict_codes=True), "stockcode") == [("12345",), ("54321A",)]


def test_descriptions_and_prices(spark):
    raw = products(spark, [("11111", "Red mug", "1"), ("11112", "???", "1"), ("11113", "42", "1"),
                           ("11114", ' "QUOTED  MUG" ', "2.500"), ("11115", "CAFÉ", "1,50"),
                           ("11116", "CAFÉ", "0")])
    out = cleaning.clean_products(raw)
    assert rows(out, "stockcode", "description", "unitprice") == [
        ("11113", "42", Decimal("1.0000")), ("11114", "QUOTED  MUG", Decimal("2.5000"))]


def test_invalid_prices_never_displace_a_valid_one(spark):
    raw = products(spark, [("22222", "JAR", "0"), ("22222", "JAR", "junk"), ("22222", "JAR", "10.5"),
                           ("22222", "JAR", "9.5"), ("22222", "JAR", "9.5")])
    assert rows(cleaning.clean_products(raw), "unitprice") == [(Decimal("9.5000"),)]


def test_product_quarantine_reasons(spark):
    raw = products(spark, [(None, "A", "1"), ("POST", "A", "1"), ("12345", "a", "1"),
                           ("12346", "B", "N/A"), ("12347", "C", "-1"), ("12347", "C", "-1"),
                           ("12348", "D", "1")])
    out = cleaning.quarantine_products(raw)
    assert rows(out, "stockcode", "reason", "rows") == [
        (None, "missing_field", 1), ("12345", "bad_description", 1), ("12346", "bad_price", 1),
        ("12347", "non_positive_price", 2), ("POST", "bad_code", 1)]


def order_lines(spark, data):
    return spark.createDataFrame(
        [(*r, dt.datetime(2025, 1, 1, 8)) for r in data],
        "invoiceno string, stockcode string, quantity string, invoicedate string, customerid string, "
        "batch_hour timestamp_ntz")


def test_order_cleaning(spark):
    raw = order_lines(spark, [("A", "11111", q, "1/1/2025 7:00", "1") for q in ["2", "2", "3", "0", "-1", "x", "2.5"]]
                      + [("B", "11111", "2", "1/1/2025 7:00", "2"), ("C", "11111", "1", None, None),
                         ("D", "99999", "1", None, "1"), ("E", "11111", "4", None, "9")])
    customer_dim = spark.createDataFrame([("1",), ("2",), ("2",)], "customerid string")
    products_dim = spark.createDataFrame(
        [("11111", dt.date(2099, 12, 31)), ("99999", dt.date(2025, 1, 1))],
        "stockcode string, eff_end_date date")
    run = cleaning.clean_order_lines(raw, customer_dim, products_dim, observe=True)
    assert rows(run.collapsed, "invoiceno", "customerid", "quantity") == [("A", "1", 5), ("B", "2", 2)]
    assert [c for _, _, c in run.stage_counts()] == [11, 6, 5, 4, 3, 2]


def test_shared_invoices(spark):
    raw = order_lines(spark, [("A", "11111", "1", None, "1"), ("A", "11112", "1", None, " 2 "),
                              ("A", "11113", "1", None, None), ("B", "11111", "1", None, "1"),
                              ("C536000", "11111", "1", None, "1"), ("536000", "11111", "1", None, "2")])
    assert rows(cleaning.shared_invoices(raw)) == [("A", 2, 3)]
    silver = spark.createDataFrame([("A", "1"), ("B", "1"), ("536000", "2")], "invoiceno string, customerid string")
    assert rows(cleaning.drop_shared_invoices(silver, raw)) == [("536000", "2"), ("B", "1")]


#: 400 order lines made up for the test: one came twice, one has an odd quantity.
LINES = ["cast(id % 399 AS string) AS invoiceno", "'11111' AS stockcode", "if(id = 5, '100', '1') AS quantity",
         "'1/1/2025 8:00' AS invoicedate", "'1' AS customerid", "timestamp_ntz'2025-01-01 09:00' AS batch_hour"]
