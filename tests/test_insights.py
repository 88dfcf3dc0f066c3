"""Analyses against answers worked out row by row, on sales made up for the tests."""

import datetime as dt
import math
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

import pytest

from starloom import schemas
from starloom.operators.baskets import baskets, frequent_pairs, recommendations
from starloom.operators.customers import cancellations, match_cancellations, repeat_purchase_rates, rfm_scores
from starloom.operators.elasticity import price_elasticity
from tests.conftest import rows

OPEN = dt.date(2099, 12, 31)
START = dt.datetime(2025, 1, 1, 9)


@pytest.fixture(scope="module")
def sales():
    """Sales of twelve products to a few customers, one of whom buys most; some without a time."""
    rng, fact = random.Random(5), {}
    for invoice in range(60):
        customer = rng.choice("1112345")
        time = None if invoice % 11 == 0 else START + dt.timedelta(days=rng.randrange(120), hours=rng.randrange(3))
        for product in rng.sample(range(12), rng.choice([1, 2, 3, 11])):
            fact[f"A{invoice:02}", f"{10000 + product}", customer] = (rng.randrange(1, 9), time)
    return [(*k, *v) for k, v in fact.items()]


def fact_table(spark, sales):
    return spark.createDataFrame(sales, schemas.ORDERS_FACT)


@pytest.mark.parametrize("block", [200, 3])
def test_pairs_and_recommendations(spark, sales, block):
    items, bought = defaultdict(set), defaultdict(set)
    for invoice, product, customer, *_ in sales:
        items[invoice].add(product)
        bought[customer].add(product)
    n, single, double = len(items), defaultdict(int), defaultdict(int)
    for basket in items.values():
        for p in basket:
            single[p] += 1
        for pair in combinations(sorted(basket), 2):
            double[pair] += 1
    pairs = frequent_pairs(baskets(fact_table(spark, sales)), per_thousand=250, block=block)
    listed = {p: k for p, k in double.items() if 4 * k >= n}
    got = {(r.stockcode_a, r.stockcode_b): r for r in pairs.collect()}
    assert {p: r.invoices for p, r in got.items()} == listed and len(listed) > 3
    assert all(r.lift == pytest.approx(r.invoices * n / single[a] / single[b]) for (a, b), r in got.items())
    want = []
    for customer, own in bought.items():
        offers = {}
        for (a, b), k in listed.items():
            for x, y in ((a, b), (b, a)):
                if x in own and y not in own:
                    offers[y] = min(offers.get(y, (0, "")), (-k / single[x], x))
        best = sorted((s, y, x) for y, (s, x) in offers.items())[:3]
        want += [(customer, i + 1, y, x) for i, (s, y, x) in enumerate(best)]
    got = recommendations(fact_table(spark, sales), pairs)
    assert rows(got, "customerid", "rank", "stockcode", "because_of") == want


def test_cancellations_find_the_latest_earlier_purchase(spark, sales):
    rng = random.Random(6)
    lines = [(f"C{i}", f"{10000 + rng.randrange(12)}", f"-{i % 3 + 1}", None if i % 9 == 0 else f"{i % 5 + 1}/{i % 28 + 1}/2025 9:00",
              rng.choice(["1", "2", None])) for i in range(80)]
    raw = spark.createDataFrame([(*x, START) for x in [*lines, *lines[:20]]], "invoiceno string, stockcode string, quantity string, "
                                "invoicedate string, customerid string, batch_hour timestamp_ntz")
    want = []
    for invoice, product, quantity, text, customer in lines:
        at = dt.datetime.strptime(text, "%m/%d/%Y %H:%M") if text else None
        found = [(t, i) for i, p, c, _, t in sales if at and t and t <= at and (p, c) == (product, customer)]
        time, purchase = max(found, default=(None, None))
        want.append((invoice, product, customer, -int(quantity), at, purchase, time, (at.date() - time.date()).days if time else None))
    assert sum(w[5] is not None for w in want) > 10
    assert rows(match_cancellations(cancellations(raw), fact_table(spark, sales))) == want


def test_scores_and_repeat_rates(spark, sales):
    prices = {f"{10000 + p}": Decimal(p) / 8 + 1 for p in range(12)}
    dim = spark.createDataFrame([(s, "JAR", p, START.date(), OPEN) for s, p in prices.items()], schemas.PRODUCT_HISTORY)
    sales = [*sales, ("B1", "10001", "9", 1, None)]
    newest = max(s[4] for s in sales if s[4])
    figures = {}
    for c in {s[2] for s in sales}:
        own = [s for s in sales if s[2] == c]
        last = max((s[4] for s in own if s[4]), default=None)
        figures[c] = (-(newest.date() - last.date()).days if last else -math.inf, len({s[0] for s in own}), round(sum(s[3] * prices[s[1]] for s in own), 2))
    score = {c: tuple(1 + 5 * sum(o[i] < f[i] for o in figures.values()) // len(figures) for i in range(3)) for c, f in figures.items()}
    got = rfm_scores(fact_table(spark, sales), dim)
    assert rows(got, "customerid", "recency_score", "frequency_score", "monetary_score") == [(c, *s) for c, s in score.items()]
    months = defaultdict(set)
    for s in sales:
        if s[4]:
            months[s[4].date().replace(day=1)].add(s[2])
    again = {m: len({c for c in cs if any(c in months[e] for e in months if e < m)}) for m, cs in months.items()}
    assert rows(repeat_purchase_rates(fact_table(spark, sales)), "month", "buyers", "repeat_buyers") == [(m, len(months[m]), k) for m, k in again.items()]


def test_overlapping_price_changes(spark, sales):
    first, changes = START.date(), [0, 40, 45, 60]
    versions = []
    for i, product in enumerate(("10001", "10002", "10003")):
        days = [first + dt.timedelta(days=d + (i == 2)) for d in changes]
        versions += [(product, "JAR", Decimal(2 + (k * (i + 1)) % 4), a, b) for k, (a, b) in enumerate(zip(days, [*days[1:], OPEN]))]
    got = {r.change_date: r for r in price_elasticity(fact_table(spark, sales), spark.createDataFrame(versions, schemas.PRODUCT_HISTORY)).collect()}
    times = [s[4].date() for s in sales if s[4]]
    price = {(v[0], v[3]): v[2] for v in versions}
    changed = defaultdict(int)
    for p, _, new, a, _ in versions:
        old = next((v[2] for v in versions if v[0] == p and v[4] == a), None)
        changed[a] += old is not None and old != new
    assert {d: r.changed_products for d, r in got.items()} == {d: k for d, k in changed.items() if k} and price
    for day, r in got.items():
        def units(a, b):
            return sum(s[3] for s in sales if s[4] and s[1][:4] == "1000" and a <= (s[4].date() - day).days < b)

        def mean(on):
            return sum(float(v[2]) for v in versions if v[3] <= on < v[4]) / 3

        before, after, old, new = units(-30, 0), units(0, 30), mean(day - dt.timedelta(days=1)), mean(day)
        assert (r.units_before, r.units_after) == (before, after) and (r.old_price, r.new_price) == pytest.approx((old, new))
        inside = min(times) <= day - dt.timedelta(days=30) and day + dt.timedelta(days=29) <= max(times)
        want = (after - before) / before / ((new - old) / old) if inside and before and old != new else None
        assert r.elasticity == (pytest.approx(want) if want is not None else None)
