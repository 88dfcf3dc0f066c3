import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starloom.functions import (
    blank_as_null,
    clean_description,
    is_upper_text,
    map_aliases,
    parse_invoice_time,
    parse_price,
    parse_quantity,
    words,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_blank_as_null(spark):
    assert one_col(spark, [" a ", "", "   ", None, "b"], blank_as_null) == ["a", None, None, None, "b"]


def test_aliases_are_exact(spark):
    out = one_col(spark, ["EIRE", "USA", "RSA", "eire", "France", None], map_aliases)
    assert out == ["Ireland", "United States", "South Africa", "eire", "France", None]


def test_upper_text(spark):
    out = one_col(spark, ["RED MUG", "Red mug", "???", "42", "CAFÉ", "", None], is_upper_text)
    assert out == [True, False, False, True, True, False, None]


def test_clean_description(spark):
    assert one_col(spark, ['  "RED  MUG" ', 'A"B'], clean_description) == ["RED  MUG", "AB"]


def test_words_keep_empty_word(spark):
    assert one_col(spark, ["A  B", "ONE"], words) == [["A", "", "B"], ["ONE"]]


def test_parse_price(spark):
    out = one_col(spark, ["2.50", "2.5", "2.500", " 2.50 ", "junk", "N/A", "1,50", "", "-1.25", "1e3", None],
                  parse_price)
    d = Decimal("2.5000")
    assert out == [d, d, d, d, None, None, None, None, Decimal("-1.2500"), None, None]


def test_parse_quantity(spark):
    out = one_col(spark, ["2", " 3 ", "-1", "0", "x", "2.5", "1e3", "3.0", "--1", "", None,
                          "99999999999999999999"], parse_quantity)
    assert out == [2, 3, -1, 0, None, None, None, None, None, None, None, None]


def test_parse_invoice_time(spark):
    values = ["1/1/2025 7:17", "03/04/2025 08:05", " 12/31/2025 23:59 ", "2/30/2025 9:15",
              "13/32/2025 10:00", "1/1/2025 24:00", "1/1/2025 7:5", "3/4/2025 8:05:33",
              "2025-03-04 10:15", "1/1/25 9:00", "N/A", "", None]
    out = one_col(spark, values, parse_invoice_time)
    assert out[:3] == [dt.datetime(2025, 1, 1, 7, 17), dt.datetime(2025, 3, 4, 8, 5),
                       dt.datetime(2025, 12, 31, 23, 59)]
    assert out[3:] == [None] * 10


def test_parse_invoice_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        out = one_col(spark, ["3/9/2025 2:30"], parse_invoice_time)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert out == [dt.datetime(2025, 3, 9, 2, 30)]
