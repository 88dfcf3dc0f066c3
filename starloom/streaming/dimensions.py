"""Dimension feeds as streams: each daily file merged as it arrives.

Each feed day must land as one file, so a day is cleaned whole.  A
micro-batch holding several days applies them in day order; a day received
twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom import schemas
from starloom.operators.cleaning import clean_customers, clean_products
from starloom.operators.scd import scd1_upsert, scd2_merge
from starloom.streaming.sink import SnapshotSink, start_sink


def start_customer_dim_stream(feed: DataFrame, lookup: DataFrame, table: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Upsert each arriving customer file into the type 1 customer dimension."""
    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return scd1_upsert(stored, clean_customers(batch, lookup), "customerid",
                           schemas.CUSTOMER_VALUES)

    sink = SnapshotSink(feed.sparkSession, table, schemas.CUSTOMER_DIM, merge)
    return start_sink(feed, sink, checkpoint, available_now)


def start_product_dim_stream(feed: DataFrame, table: str, checkpoint: str,
                             available_now: bool = True) -> StreamingQuery:
    """Merge each arriving product file into the type 2 product history."""
    def merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
        return scd2_merge(stored, clean_products(batch), "stockcode", schemas.PRODUCT_VALUES)

    sink = SnapshotSink(feed.sparkSession, table, schemas.PRODUCT_HISTORY, merge)
    return start_sink(feed, sink, checkpoint, available_now)
