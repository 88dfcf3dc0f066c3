"""Approximate jobs against exact brute-force answers."""

import math

import pytest
from pyspark.sql import functions as F

from starloom.plans import layers, sales


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_buyers_per_country(spark, root):
    fact, dim = layers.orders_fact(spark, root), layers.customer_dim(spark, root)
    exact = dict(fact.join(dim, "customerid").groupBy("country")
                 .agg(F.count_distinct("customerid")).collect())
    approx = dict(sales.approx_buyers_per_country(spark, root).collect())
    assert set(approx) == set(exact)
    assert all(abs(approx[c] - exact[c]) <= 0.05 * exact[c] for c in exact)


def test_buyers_per_product(spark, root):
    fact = layers.orders_fact(spark, root)
    exact = dict(fact.groupBy("stockcode").agg(F.count_distinct("customerid")).collect())
    approx = dict(sales.approx_buyers_per_product(spark, root).collect())
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert approx[k] == v if v <= 100 else abs(approx[k] - v) <= 0.05 * v


def test_quantiles(spark, root):
    fact = layers.orders_fact(spark, root)
    values = {}
    for r in fact.groupBy("stockcode").agg(F.sort_array(F.collect_list("quantity")).alias("q")).collect():
        values[r.stockcode] = r.q
    for r in sales.approx_quantity_quantiles(spark, root).collect():
        q = values[r.stockcode]
        n = len(q)
        assert r.n == n
        slack = max(1, math.floor(0.01 * n))
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(q) if v == got]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


def test_heavy_hitters(spark, root):
    fact = layers.orders_fact(spark, root)
    total = fact.agg(F.sum("quantity")).first()[0]
    units = dict(fact.groupBy("stockcode").agg(F.sum("quantity")).collect())
    got = dict(sales.approx_top_products(spark, root).collect())
    assert {s for s, u in units.items() if u >= 0.01 * total} <= set(got)
    assert all(units[s] >= 0.009 * total and abs(u - units[s]) <= 0.001 * total for s, u in got.items())
