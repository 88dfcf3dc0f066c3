"""Type 1 and type 2 loads on made-up batches, applied one load at a time."""

import datetime as dt
from decimal import Decimal

from starloom import schemas
from starloom.operators.scd import (
    OPEN_END,
    current_versions,
    last_closed_versions,
    scd1_upsert,
    scd2_classify,
    scd2_merge,
    versions_at,
)
from tests.conftest import rows

DAY = [None] + [dt.date(2025, 1, d) for d in range(1, 10)]


def cust_batch(spark, day, data):
    return spark.createDataFrame([(day, i, c, c[:3].upper(), "Europe") for i, c in data],
                                 "feed_date date, customerid string, country string, country_code string, "
                                 "region string")


def load_scd1(spark, batches, touch=True):
    dim = spark.createDataFrame([], schemas.CUSTOMER_DIM)
    for b in batches:
        dim = scd1_upsert(dim, b, "customerid", schemas.CUSTOMER_VALUES, touch_unchanged=touch)
        dim = spark.createDataFrame(dim.collect(), schemas.CUSTOMER_DIM)
    return dim


def test_scd1_days(spark):
    b1 = cust_batch(spark, DAY[1], [("1", "France"), ("2", "Spain"), ("3", "Italy")])
    b2 = cust_batch(spark, DAY[2], [("1", "Germany"), ("2", "Spain"), ("4", "Malta")])
    dim = load_scd1(spark, [b1, b2])
    assert rows(dim, "customerid", "country", "record_insert_date", "record_update_date") == [
        ("1", "Germany", DAY[1], DAY[2]), ("2", "Spain", DAY[1], DAY[2]),
        ("3", "Italy", DAY[1], DAY[1]), ("4", "Malta", DAY[2], DAY[2])]
    strict = load_scd1(spark, [b1, b2], touch=False)
    assert rows(strict, "customerid", "record_insert_date", "record_update_date") == [
        ("1", DAY[1], DAY[2]), ("2", DAY[1], DAY[1]), ("3", DAY[1], DAY[1]), ("4", DAY[2], DAY[2])]


def test_scd1_one_multi_day_batch_equals_daily_loads(spark):
    b1 = cust_batch(spark, DAY[1], [("1", "France"), ("2", "Spain")])
    b2 = cust_batch(spark, DAY[2], [("1", "Germany")])
    b3 = cust_batch(spark, DAY[3], [("1", "France"), ("2", "Spain")])
    for touch in (True, False):
        daily = load_scd1(spark, [b1, b2, b3], touch)
        once = load_scd1(spark, [b1.unionByName(b2).unionByName(b3)], touch)
        assert rows(daily) == rows(once)


def test_scd1_replay_changes_nothing(spark):
    b1 = cust_batch(spark, DAY[1], [("1", "France"), ("2", "Spain")])
    b2 = cust_batch(spark, DAY[2], [("1", "Germany")])
    b3 = cust_batch(spark, DAY[3], [("1", "France")])
    for touch in (True, False):
        dim = load_scd1(spark, [b1, b2, b3], touch)
        again = load_scd1(spark, [b1, b2, b3, b2, b1.unionByName(b2).unionByName(b3)], touch)
        assert rows(dim) == rows(again)


def test_scd1_strict_run_start(spark):
    batches = [cust_batch(spark, DAY[1], [("1", "France")]), cust_batch(spark, DAY[2], [("1", "Spain")]),
               cust_batch(spark, DAY[3], [("1", "Spain")]), cust_batch(spark, DAY[4], [("1", "France")]),
               cust_batch(spark, DAY[5], [("1", "France")])]
    dim = load_scd1(spark, batches, touch=False)
    assert rows(dim, "country", "record_insert_date", "record_update_date") == [("France", DAY[1], DAY[4])]


def prod_batch(spark, day, data, extra=None):
    cols = "feed_date date, stockcode string, description string, unitprice decimal(18,4)"
    if extra:
        cols += f", {extra} string"
    return spark.createDataFrame([(day, *r) for r in data], cols)


def load_scd2(spark, batches, values=None):
    values = values or schemas.PRODUCT_VALUES
    dim = spark.createDataFrame([], schemas.PRODUCT_HISTORY)
    for b in batches:
        dim = scd2_merge(dim, b, "stockcode", values)
        dim = spark.createDataFrame(dim.collect(), dim.schema)
    return dim


def test_scd2_return_to_earlier_price(spark):
    p = [prod_batch(spark, DAY[d], [("A", "JAR", Decimal(x))]) for d, x in [(1, "5"), (2, "4"), (3, "5")]]
    dim = load_scd2(spark, p)
    assert rows(dim, "unitprice", "eff_start_date", "eff_end_date") == [
        (Decimal("5.0000"), DAY[1], DAY[2]), (Decimal("4.0000"), DAY[2], DAY[3]), (Decimal("5.0000"), DAY[3], OPEN_END)]


def test_scd2_same_day_reload(spark):
    first = prod_batch(spark, DAY[1], [("A", "JAR", Decimal("5"))])
    d2a = prod_batch(spark, DAY[2], [("A", "JAR", Decimal("4"))])
    d2b = prod_batch(spark, DAY[2], [("A", "JAR", Decimal("4"))])
    dim = load_scd2(spark, [first, d2a, d2b])
    assert rows(dim, "unitprice", "eff_start_date", "eff_end_date") == [
        (Decimal("5.0000"), DAY[1], DAY[2]), (Decimal("4.0000"), DAY[2], OPEN_END)]


def test_scd2_unchanged_absent_and_new_keys(spark):
    b1 = prod_batch(spark, DAY[1], [("A", "JAR", Decimal("5")), ("B", "CUP", Decimal("2"))])
    b2 = prod_batch(spark, DAY[2], [("A", "JAR", Decimal("5")), ("C", "PLATE", Decimal("3"))])
    b3 = prod_batch(spark, DAY[3], [("A", "BIG JAR", Decimal("5"))])
    dim = load_scd2(spark, [b1, b2, b3])
    assert rows(dim, "stockcode", "description", "eff_start_date", "eff_end_date") == [
        ("A", "JAR", DAY[1], DAY[3]), ("A", "BIG JAR", DAY[3], OPEN_END),
        ("B", "CUP", DAY[1], OPEN_END), ("C", "PLATE", DAY[2], OPEN_END)]
    status = scd2_classify(spark.createDataFrame([], schemas.PRODUCT_HISTORY),
                           b1.unionByName(b2).unionByName(b3), "stockcode", schemas.PRODUCT_VALUES)
    assert rows(status, "feed_date", "stockcode", "status") == [
        (DAY[1], "A", "new"), (DAY[1], "B", "new"), (DAY[2], "A", "unchanged"), (DAY[2], "C", "new"),
        (DAY[3], "A", "changed")]


def test_scd2_laws_multi_day_and_replay(spark):
    batches = [prod_batch(spark, DAY[d], [("A", "JAR", Decimal(str(d % 3 + 1))), ("B", "CUP", Decimal("2"))])
               for d in range(1, 8)]
    daily = load_scd2(spark, batches)
    once = load_scd2(spark, [batches[0].unionByName(batches[1]).unionByName(batches[2]),
                             batches[3].unionByName(batches[4]).unionByName(batches[5]).unionByName(batches[6])])
    assert rows(daily) == rows(once)
    again = load_scd2(spark, batches + batches[2:5])
    assert rows(daily) == rows(again)
    open_rows = current_versions(daily)
    assert open_rows.groupBy("stockcode").count().where("count <> 1").count() == 0
    hist = sorted((r.eff_start_date, r.eff_end_date) for r in daily.where("stockcode = 'A'").collect())
    assert all(a[1] == b[0] for a, b in zip(hist, hist[1:]))


def test_scd2_added_column(spark):
    b1 = prod_batch(spark, DAY[1], [("A", "JAR", Decimal("5")), ("B", "CUP", Decimal("2"))])
    b2 = prod_batch(spark, DAY[2], [("A", "JAR", Decimal("5"), "red")], extra="colour")
    dim = load_scd2(spark, [b1])
    dim = scd2_merge(dim, b2, "stockcode", [*schemas.PRODUCT_VALUES, "colour"])
    assert "colour" in dim.columns
    assert rows(dim, "stockcode", "colour", "eff_start_date", "eff_end_date") == [
        ("A", None, DAY[1], DAY[2]), ("A", "red", DAY[2], OPEN_END), ("B", None, DAY[1], OPEN_END)]


def test_point_in_time_and_last_closed(spark):
    batches = [prod_batch(spark, DAY[1], [("A", "JAR", Decimal("5")), ("B", "CUP", Decimal("2"))]),
               prod_batch(spark, DAY[3], [("A", "JAR", Decimal("4"))]),
               prod_batch(spark, DAY[5], [("B", "CUP", Decimal("3"))]),
               prod_batch(spark, DAY[7], [("C", "PLATE", Decimal("3"))])]
    dim = load_scd2(spark, batches)
    assert rows(versions_at(dim, DAY[3]), "stockcode", "unitprice") == [
        ("A", Decimal("4.0000")), ("B", Decimal("2.0000"))]
    assert rows(last_closed_versions(dim), "stockcode", "eff_end_date") == [("B", DAY[5])]
