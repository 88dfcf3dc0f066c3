"""Schemas of the stored silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(18, 4)
MONEY = T.DecimalType(18, 2)

CUSTOMER_VALUES = ["country", "country_code", "region"]
PRODUCT_VALUES = ["description", "unitprice"]

CUSTOMER_DIM = T.StructType([
    T.StructField("customerid", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("record_insert_date", T.DateType()),
    T.StructField("record_update_date", T.DateType()),
])

PRODUCT_HISTORY = T.StructType([
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unitprice", PRICE),
    T.StructField("eff_start_date", T.DateType()),
    T.StructField("eff_end_date", T.DateType()),
])

PRODUCTS_DIM = T.StructType([
    T.StructField("stockcode", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("unitprice", PRICE),
    T.StructField("product_code", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("eff_start_date", T.DateType()),
    T.StructField("eff_end_date", T.DateType()),
])

ORDER_LINES = T.StructType([
    T.StructField("invoiceno", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoicedate", T.StringType()),
    T.StructField("customerid", T.StringType()),
])

ORDERS_FACT = T.StructType([
    T.StructField("invoiceno", T.StringType()),
    T.StructField("stockcode", T.StringType()),
    T.StructField("customerid", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("invoicedate", T.TimestampNTZType()),
])

ORDER_LINES_TEXT = T.StructType([
    T.StructField(c, T.StringType())
    for c in ("invoiceno", "stockcode", "quantity", "invoicedate", "customerid")
])
