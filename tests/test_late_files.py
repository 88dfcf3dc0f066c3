"""Feed files that arrive late, and product versions over several loads."""

import datetime as dt

import pytest
from starloom.sources.feeds import CUSTOMER_FEED, file_days, list_files, read_feed
from tests.conftest import rows

FEEDS = {"customer_feed": "feed_date", "product_feed": "feed_date", "order_lines": "batch_hour"}


def bronze_feeds(spark, root, customers, products=(), orders=()):
    """Write feeds made up for a test, and two countries."""
    for name, rows, schema in [
        ("customer_feed", customers, "customerid string, country string, feed_date date"),
        ("product_feed", products, "stockcode string, description string, unitprice string, feed_date date"),
        ("order_lines", orders, "invoiceno string, stockcode string, quantity string, invoicedate string, customerid string, batch_hour timestamp_ntz"),
        ("country_ref", [(c[:3].upper(), (c, c), ["Europe"]) for c in ("France", "Spain")],
         "cca3 string, name struct<common:string, official:string>, continents array<string>"),
    ]:
        spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")
    return root


DAY = [dt.date(2025, 1, d) for d in range(1, 6)]


def test_paths_are_worked_out_for_files_not_for_rows(spark, scratch):
    feed = [("1", "France", dt.date(2025, 1, 1)), ("2", "Spain", dt.date(2025, 1, 1)), ("3", "Spain", dt.date(2025, 1, 2)), ("4", "Italy", None)]
    raw = spark.createDataFrame(feed, "customerid string, country string, feed_date date").coalesce(1)
    raw.write.parquet(f"{scratch}/a b+c/customer_feed.parquet")
    root = f"{scratch}/a b+c"
    listed = list_files(spark, root, CUSTOMER_FEED)
    found = file_days(read_feed(spark, root, CUSTOMER_FEED, with_file=True), CUSTOMER_FEED, listed)
    assert rows(found.join(listed, ["path", "length", "modified"]), "arrival", "rows") == [(dt.date(2025, 1, 1), 2), (dt.date(2025, 1, 2), 1)]
    per_row = found._jdf.queryExecution().optimizedPlan().toString().partition("Aggregate")[2].partition("\n")[2]
    assert "customer" in per_row and "UrlCodec" not in per_row and "url_decode" not in per_row
