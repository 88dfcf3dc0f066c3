"""Raw (bronze) feeds.

A bronze root holds one table per feed: ``customer_feed``, ``product_feed``,
``order_lines`` and ``country_ref``.  A table is either a Parquet dataset
``<root>/<name>.parquet`` or a folder of header CSV files ``<root>/<name>/``.
Feed columns are always text; only the arrival column is typed.
"""

from __future__ import annotations

import csv
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources import fs


@dataclass(frozen=True)
class Feed:
    name: str
    text_columns: tuple[str, ...]
    arrival_column: str
    arrival_type: T.DataType
    grows: bool = False  # later files may add columns

    @property
    def schema(self) -> T.StructType:
        fields = [T.StructField(c, T.StringType(), True) for c in self.text_columns]
        fields.append(T.StructField(self.arrival_column, self.arrival_type, True))
        return T.StructType(fields)


CUSTOMER_FEED = Feed("customer_feed", ("customerid", "country"), "feed_date", T.DateType())
PRODUCT_FEED = Feed("product_feed", ("stockcode", "description", "unitprice"),
                    "feed_date", T.DateType(), grows=True)
ORDER_FEED = Feed("order_lines",
                  ("invoiceno", "stockcode", "quantity", "invoicedate", "customerid"),
                  "batch_hour", T.TimestampNTZType())


#: Folders ``delivery=<name>`` keep landed files apart; the name is no feed column.
DELIVERY = "delivery"


def _as_text(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep the feed's columns, every feed column as text.

    Columns are taken by name; ones that no file has are null.  Extra columns a later feed
    adds are kept after them, also as text, so a load can accept a widened schema.
    """
    cols = {c.lower(): c for c in df.columns}
    text = [(F.col(cols[c]) if c in cols else F.lit(None)).cast("string").alias(c) for c in feed.text_columns]
    arrival = F.col(cols[feed.arrival_column]).cast(feed.arrival_type).alias(feed.arrival_column)
    known = {*feed.text_columns, feed.arrival_column, DELIVERY, FILE}
    extra = [F.col(c).cast("string").alias(c.lower()) for c in df.columns if c.lower() not in known]
    return df.select(*text, arrival, *extra, *(c for c in df.columns if c == FILE))


#: Name of the column that tells which file a row comes from, where asked for.
FILE = "_file"


def _with_file(df: DataFrame) -> DataFrame:
    return df.withColumn(FILE, F.col("_metadata.file_path"))


def listed_path(file: Column | str) -> Column:
    """The file of a row written as listings write it; apply it to few rows, not to every row of a feed."""
    file = F.col(file) if isinstance(file, str) else file
    return _plain(F.url_decode(F.replace(file, F.lit("+"), F.lit("%2B"))))


def _plain(path: Column) -> Column:
    return F.regexp_replace(path, "^file:/+", "file:/")


def read_csv_files(spark: SparkSession, files: list[str], with_file: bool = False) -> DataFrame:
    """Header CSV files as text columns, matched by name whatever their order in a file.

    Files are read in groups with the same header; a column that a file lacks is null in its rows.
    Values are kept as they are, line breaks and quotes included; empty text is null.
    """
    groups: dict[tuple[str, ...], list[str]] = {}
    for file in files:
        header = next(csv.reader([fs.first_line(spark, file)]))
        groups.setdefault(tuple(c.strip().lower() for c in header), []).append(file)
    out = None
    for header, group in groups.items():
        schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        df = spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').csv(group)
        df = _with_file(df) if with_file else df
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out


def _location(spark: SparkSession, root: str, feed: Feed) -> tuple[str, bool]:
    """The feed's Parquet dataset or folder of CSV files, and whether it is Parquet."""
    path = f"{root.rstrip('/')}/{feed.name}"
    parquet = fs.exists(spark, f"{path}.parquet")
    return (f"{path}.parquet" if parquet else path), parquet


def list_files(spark: SparkSession, root: str, feed: Feed) -> DataFrame:
    """The feed's files: ``path``, ``length`` and ``modified``; their contents are not read."""
    path, parquet = _location(spark, root, feed)
    ending = "parquet" if parquet else "csv*"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", f"*.{ending}").load(path)
    return files.select(_plain(F.col("path")).alias("path"), "length", F.col("modificationTime").alias("modified"))


def file_days(raw: DataFrame, feed: Feed, listed: DataFrame) -> DataFrame:
    """The days or hours (``arrival``) in each listed file that ``raw`` was read from, with their rows and a checksum."""
    # 31 bits of each row's hash, so that their sum can't overflow
    mark = F.pmod(F.xxhash64(*(c for c in raw.columns if c != FILE)), F.lit(2**31 - 1))
    found = raw.groupBy(FILE, F.col(feed.arrival_column).alias("arrival")).agg(F.count("*").alias("rows"), F.sum(mark).alias("checksum"))
    found = found.where(F.col("arrival").isNotNull()).withColumn("path", listed_path(FILE)).drop(FILE)
    # Every file read is listed.  An inner join would check first that no path is null, and so work out the path of every row.
    return found.join(listed, "path", "left").select(*listed.columns, "arrival", "rows", "checksum")


def read_feed(spark: SparkSession, root: str, feed: Feed, files: list[str] | None = None, with_file: bool = False) -> DataFrame:
    """Read one bronze feed from ``root`` as text columns plus its arrival column.

    ``files`` limits the read to some of its files; ``with_file`` adds each row's file.
    """
    path, parquet = _location(spark, root, feed)
    if not parquet:
        files = files or [r.path for r in list_files(spark, root, feed).collect()]
        return _as_text(read_csv_files(spark, files, with_file), feed)
    reader = spark.read.option("mergeSchema", feed.grows)
    if files and fs.is_dir(spark, path):
        reader = reader.option("basePath", path)
    df = reader.parquet(*(files or [path]))
    return _as_text(_with_file(df) if with_file else df, feed)


def land_csv_files(spark: SparkSession, files: list[str], feed: Feed, arrival: dt.date | dt.datetime, root: str, delivery: str) -> None:
    """Add delivered CSV files to the bronze feed, stamped with the day or hour of the load.

    The files need no arrival column.  Landing a delivery again replaces it, so a stopped
    landing can be repeated.
    """
    stamp = F.lit(str(arrival)).cast(feed.arrival_type)
    rows = _as_text(read_csv_files(spark, files).withColumn(feed.arrival_column, stamp), feed)
    rows.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{feed.name}.parquet/{DELIVERY}={delivery}")
