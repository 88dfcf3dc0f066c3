"""Plan checks: built-in expressions only, pushed-down scans, no whole-fact single task."""

import pytest
from pyspark.sql import functions as F

from starloom.plans import dimensions, sales, silver


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.mark.parametrize("job", [sales.revenue_by_country, sales.sales_by_price_band, sales.top_price_drops,
                                 sales.top_customers_by_revenue, dimensions.categorize_products,
                                 silver.clean_order_feed, dimensions.product_dim_scd2])
def test_no_python_udfs(spark, root, job):
    p = plan(job(spark, root))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_prunes_columns(spark, root):
    text = plan(silver.clean_order_feed(spark, root))
    assert "ReadSchema: struct<invoiceno:string,stockcode:string,quantity:string,invoicedate:string,customerid:string>" in text


def test_a_filter_on_the_feed_day_reaches_the_scan(spark, root):
    one_day = silver.clean_customer_feed(spark, root).where(F.col("feed_date") == F.lit("2025-01-01").cast("date"))
    assert "EqualTo(feed_date,2025-01-01)" in plan(one_day)


def test_top_customers_does_not_rank_the_whole_table_in_one_task(spark, root):
    text = plan(sales.top_customers_by_revenue(spark, root))
    assert "WindowGroupLimit" in text
