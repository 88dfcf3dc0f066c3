"""Property checks of the type 2 merge on generated histories."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom import schemas
from starloom.operators.scd import OPEN_END, scd2_merge
from tests.conftest import rows

BATCH = "feed_date date, stockcode string, description string, unitprice decimal(18,4)"

day_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["A", "B", "C"]), st.sampled_from(["JAR", "POT"]),
              st.sampled_from(["1", "2", "3"])),
    min_size=1, max_size=14,
    unique_by=lambda r: (r[0], r[1]))


def batches(spark, data):
    by_day = {}
    for d, k, desc, p in data:
        by_day.setdefault(d, []).append((dt.date(2025, 1, d), k, desc, Decimal(p)))
    return [spark.createDataFrame(by_day[d], BATCH) for d in sorted(by_day)]


def load(spark, loads):
    dim = spark.createDataFrame([], schemas.PRODUCT_HISTORY)
    for b in loads:
        dim = scd2_merge(dim, b, "stockcode", schemas.PRODUCT_VALUES)
        dim = spark.createDataFrame(dim.collect(), schemas.PRODUCT_HISTORY)
    return rows(dim)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=day_rows)
def test_daily_loads_equal_one_batch_and_replays(spark, data):
    daily = batches(spark, data)
    one = daily[0]
    for b in daily[1:]:
        one = one.unionByName(b)
    result = load(spark, daily)
    assert result == load(spark, [one])
    assert result == load(spark, daily + daily[:2])
    versions = {}
    for key, desc, price, start, end in result:
        versions.setdefault(key, []).append((start, end, desc, price))
    for key, vs in versions.items():
        vs.sort()
        assert sum(1 for v in vs if v[1] == OPEN_END) == 1
        assert all(a[1] == b[0] for a, b in zip(vs, vs[1:]))
        assert all((a[2], a[3]) != (b[2], b[3]) for a, b in zip(vs, vs[1:]))


CUSTOMERS = "feed_date date, customerid string, country string, country_code string, region string"

customer_rows = st.lists(
    st.tuples(st.integers(1, 6), st.sampled_from(["1", "2", "3"]), st.sampled_from(["France", "Spain"])),
    min_size=1, max_size=14, unique_by=lambda r: (r[0], r[1]))


def load1(spark, loads, touch):
    from starloom.operators.scd import scd1_upsert

    dim = spark.createDataFrame([], schemas.CUSTOMER_DIM)
    for b in loads:
        dim = scd1_upsert(dim, b, "customerid", schemas.CUSTOMER_VALUES, touch_unchanged=touch)
        dim = spark.createDataFrame(dim.collect(), schemas.CUSTOMER_DIM)
    return rows(dim)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=customer_rows)
def test_type1_daily_batched_replayed_and_brute_force(spark, data):
    by_day = {}
    for d, k, c in data:
        by_day.setdefault(d, []).append((dt.date(2025, 1, d), k, c, c[:3].upper(), "Europe"))
    daily = [spark.createDataFrame(by_day[d], CUSTOMERS) for d in sorted(by_day)]
    one = daily[0]
    for b in daily[1:]:
        one = one.unionByName(b)
    for touch in (True, False):
        result = load1(spark, daily, touch)
        assert result == load1(spark, [one], touch)
        assert result == load1(spark, daily + daily[:1], touch)
        expected = []
        for key in sorted({k for _, k, _ in data}):
            seq = sorted((d, c) for d, k, c in data if k == key)
            last = seq[-1][1]
            since = seq[-1][0]
            for d, c in reversed(seq):
                if c != last:
                    break
                since = d
            update = seq[-1][0] if touch else since
            expected.append((key, last, last[:3].upper(), "Europe", dt.date(2025, 1, seq[0][0]),
                             dt.date(2025, 1, update)))
        assert result == expected
