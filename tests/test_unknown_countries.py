"""Unknown country names and the names they are close to; customers and lines are made up for the test."""

import datetime as dt
import unicodedata
from decimal import Decimal

from starloom.operators.unknown_countries import closest_names, lost_to_unknown_countries
from starloom.schemas import CUSTOMER_DIM, PRODUCT_HISTORY
from tests.conftest import rows

NAMES = ["France", "Curaçao", "Niger", "Nigeria", "Oman", "Iran", "Iraq"]


def test_closest_names(spark):
    want = {
        "france": "France", "Frnace": "France", "Farnce": "France", "Franc": "France", "Francee": "France", "Grance": "France",
        "Curacao": "Curaçao", unicodedata.normalize("NFD", "CURAÇAO"): "Curaçao", "Nigeri": "Niger", "Iral": "Iran",
        "rancef": None, "Frnce x": None, "O": None, "x" * 5000: None, "Omna": "Oman",
    }
    texts = spark.createDataFrame([(t,) for t in [*want, "", None]], "text string")
    names = spark.createDataFrame([(n,) for n in [*NAMES, None, ""]], "name string")
    assert {r.text: r.name for r in closest_names(texts, names).collect()} == {t: n for t, n in want.items() if n}
    assert closest_names(texts, names.limit(0)).isEmpty()


def test_costs_of_unknown_countries(spark):
    day = dt.date(2025, 1, 1)
    feed = [(" 1 ", "Frnace"), ("2", "Frnace "), ("2", "Frnace "), ("3", "Atlantis"), ("4", "France"), ("5", "Frnace")]
    raw = spark.createDataFrame([(*r, day) for r in feed] + [("3", "Frnace", day + dt.timedelta(1))], "customerid string, country string, feed_date date")
    lookup = spark.createDataFrame([("France", "FRA", "Europe")], "country string, country_code string, region string")
    dim = spark.createDataFrame([("4", "France", "FRA", "Europe", day, day), ("5", "France", "FRA", "Europe", day, day)], CUSTOMER_DIM)
    products = spark.createDataFrame([("10001", "LAMP", Decimal(1), day, dt.date(2099, 12, 31))], PRODUCT_HISTORY)
    lines = [("A1", "10001", "3", "1/1/2025 9:00", "1"), ("A1", "10001", " 3", "1/1/2025 9:00", "1 "), ("A2", "10001", "4", "x", "3"),
             ("A3", "99999", "5", "x", "3"), ("A4", "10001", "-5", "x", "3"), ("A5", "10001", "6", "x", "5"), ("A6", "10001", "6", "x", None)]
    orders = spark.createDataFrame([(*r, dt.datetime(2025, 1, 2)) for r in lines],
                                   "invoiceno string, stockcode string, quantity string, invoicedate string, customerid string, batch_hour timestamp_ntz")
    assert rows(lost_to_unknown_countries(raw, lookup, dim, orders, products)) == [
        ("Atlantis", 1, 1, 4, None), ("Frnace", 3, 2, 7, "France")]
