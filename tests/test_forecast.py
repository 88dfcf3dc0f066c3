"""Forecasts on sales made up for the test."""

import datetime as dt

import pytest

from starloom import schemas
from starloom.operators.forecast import forecast_units, weekly_units

SUNDAY = dt.datetime(2025, 3, 30, 12)  # the newest sale: its week counts as known


def forecasts(spark, sales):
    fact = spark.createDataFrame([(f"A{n}", code, "1", units, time) for n, (code, units, time) in enumerate(sales)], schemas.ORDERS_FACT)
    return {(r.stockcode, (r.week - dt.date(2025, 3, 24)).days // 7): (r.units, r.forecast) for r in forecast_units(weekly_units(fact)).collect()}


def weeks_ago(n):
    return SUNDAY - dt.timedelta(days=7 * n)


def test_steady_product_is_forecast_at_its_level(spark):
    got = forecasts(spark, [("10001", 6, weeks_ago(n)) for n in range(9)])
    assert sorted(got) == [("10001", k) for k in range(-3, 5)]
    assert all(f == pytest.approx(6) for _, f in got.values())
    assert [got["10001", k][0] for k in range(-3, 5)] == [6] * 4 + [None] * 4


def test_forecasts_ignore_sales_after_their_weeks(spark):
    old = [("10001", 8, weeks_ago(7)), ("10001", 2, weeks_ago(4)), ("10002", 1, SUNDAY), ("10003", 5, None)]
    before = forecasts(spark, old)
    after = forecasts(spark, [*old, ("10001", 900, weeks_ago(2)), ("10004", 7, weeks_ago(1))])
    assert {k[0] for k in before} == {"10001", "10002"}  # never sold on a known day: no forecast
    assert all(after[k][1] == f for k, (_, f) in before.items() if k[1] <= 0)
    assert after["10001", -2] == (900, before["10001", -2][1])
    assert after["10001", 1][1] > before["10001", 1][1]
    assert before["10002", 0] == (1, 0.0)


def test_unfinished_week_is_forecast(spark):
    got = forecasts(spark, [("10001", 4, weeks_ago(0)), ("10001", 50, SUNDAY + dt.timedelta(days=3))])
    assert got["10001", 0][0] == 4 and got["10001", 1] == (None, 4.0)


def test_no_dated_sales(spark):
    assert forecasts(spark, [("10001", 4, None)]) == {}
