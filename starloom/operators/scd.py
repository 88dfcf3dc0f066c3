"""Slowly changing dimensions, merged set-wise.

Each merge takes the stored table and a batch that may span many load days
and returns the table as if the days had been applied one by one in order.
Work is keyed by the dimension key: one shuffle of the batch with the open
rows, and closed history passes through untouched.  Rows of a key dated on or
before what is already stored for it are replays and change nothing, so a
load can be repeated safely.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN_END = dt.date(2099, 12, 31)
START, END = "eff_start_date", "eff_end_date"
INSERTED, UPDATED = "record_insert_date", "record_update_date"


def _open_end() -> Column:
    return F.lit(OPEN_END)


def current_versions(dim: DataFrame) -> DataFrame:
    """Open type 2 rows: those ending on the open-end marker."""
    return dim.where(F.col(END) == _open_end())


def closed_versions(dim: DataFrame) -> DataFrame:
    return dim.where(F.col(END) != _open_end())


def last_closed_versions(dim: DataFrame) -> DataFrame:
    """Closed rows ending on the latest end date of the whole table."""
    closed = closed_versions(dim)
    latest = closed.select(F.max(END)).scalar()
    return closed.where(F.col(END) == latest)


def versions_at(dim: DataFrame, when: Column | dt.date | str) -> DataFrame:
    """The version of each key in force on ``when``: start <= when < end.

    On the day one version ends and the next starts, the newer one wins;
    keys whose history starts later are absent.
    """
    w = when if isinstance(when, Column) else F.lit(when).cast("date")
    return dim.where((F.col(START) <= w) & (w < F.col(END)))


# ------------------------------------------------------------------ type 1

def scd1_upsert(stored: DataFrame, batch: DataFrame, key: str, values: list[str],
                day: str = "feed_date", touch_unchanged: bool = True) -> DataFrame:
    """Type 1 upsert of a batch of one or more days.

    The batch values of a key's latest day win; ``record_insert_date`` keeps
    the first day the key was loaded; keys absent from the batch stay as they
    are.  With ``touch_unchanged`` every batch key's ``record_update_date``
    moves to its latest batch day; without it the date moves only when the
    values change, so it is the first day of the latest unbroken run of the
    final values.
    """
    s = stored.select(key, *values, INSERTED, F.col(UPDATED).alias("_day"),
                      F.lit(0).alias("_batch"))
    b = batch.select(key, *values, F.col(day).alias(INSERTED), F.col(day).alias("_day"),
                     F.lit(1).alias("_batch"))
    u = s.unionByName(b)
    vals = F.struct(*values)
    if touch_unchanged:
        return (u.groupBy(key)
                .agg(F.max_by(vals, F.struct("_day", "_batch")).alias("_v"),
                     F.min(INSERTED).alias(INSERTED), F.max("_day").alias(UPDATED))
                .select(key, *(F.col(f"_v.{v}").alias(v) for v in values), INSERTED, UPDATED))
    # Strict: the stored row stands for its values from its update date on;
    # batch rows before that date are replays.
    w = Window.partitionBy(key)
    u = (u.withColumn("_since", F.max(F.when(F.col("_batch") == 0, F.col("_day"))).over(w))
         .where((F.col("_batch") == 0) | F.col("_since").isNull() | (F.col("_day") >= F.col("_since"))))
    wo = w.orderBy("_day", "_batch")
    u = u.withColumn("_prev", F.lag(vals).over(wo))
    starts = F.when(F.col("_prev").isNull() | ~vals.eqNullSafe(F.col("_prev")), F.col("_day"))
    return (u.withColumn("_run", starts)
            .groupBy(key)
            .agg(F.max_by(vals, F.struct("_day", "_batch")).alias("_v"),
                 F.min(INSERTED).alias(INSERTED), F.max("_run").alias(UPDATED))
            .select(key, *(F.col(f"_v.{v}").alias(v) for v in values), INSERTED, UPDATED))


# ------------------------------------------------------------------ type 2

def _align(df: DataFrame, like: DataFrame, cols: list[str]) -> DataFrame:
    """Add the columns of ``cols`` that ``df`` lacks, as nulls of ``like``'s types."""
    types = dict(like.dtypes)
    missing = [c for c in cols if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast(types[c]) for c in missing}) if missing else df


def _sequence(stored: DataFrame, batch: DataFrame, key: str, values: list[str],
              day: str) -> tuple[DataFrame, Window]:
    """Open rows and batch rows per key in day order, replays dropped, each
    with the values of the row before it in ``_prev``."""
    open_rows = _align(current_versions(stored), batch, values)
    o = open_rows.select(key, *values, F.col(START).alias("_day"), F.lit(True).alias("_stored"))
    b = batch.select(key, *values, F.col(day).alias("_day"), F.lit(False).alias("_stored"))
    u = o.unionByName(b)
    w = Window.partitionBy(key)
    u = (u.withColumn("_since", F.max(F.when(F.col("_stored"), F.col("_day"))).over(w))
         .where(F.col("_stored") | F.col("_since").isNull() | (F.col("_day") > F.col("_since"))))
    wo = w.orderBy("_day")
    return u.withColumn("_prev", F.lag(F.struct(*values)).over(wo)), wo


def _differs(values: list[str]) -> Column:
    return F.col("_prev").isNull() | ~F.struct(*values).eqNullSafe(F.col("_prev"))


def scd2_changes(stored: DataFrame, batch: DataFrame, key: str, values: list[str],
                 day: str = "feed_date") -> DataFrame:
    """Open and newly opened versions of every key in the stored open rows or
    the batch, with ``_stored`` marking rows already in the table.

    A batch row opens a version when its values differ (null-safe) from the
    version before it; its day closes that version.
    """
    u, wo = _sequence(stored, batch, key, values, day)
    starts = u.where(_differs(values))
    return (starts.withColumn(END, F.coalesce(F.lead("_day").over(wo), _open_end()))
            .select(key, *values, F.col("_day").alias(START), END, "_stored"))


def scd2_classify(stored: DataFrame, batch: DataFrame, key: str, values: list[str],
                  day: str = "feed_date") -> DataFrame:
    """Each batch row's status against the history before its day: ``new``
    (no open version), ``changed`` (values differ) or ``unchanged``."""
    u, _ = _sequence(stored, batch, key, values, day)
    status = (F.when(F.col("_prev").isNull(), "new")
              .when(_differs(values), "changed")
              .otherwise("unchanged"))
    return u.where(~F.col("_stored")).select(key, F.col("_day").alias(day), status.alias("status"))


def scd2_merge(stored: DataFrame, batch: DataFrame, key: str, values: list[str],
               day: str = "feed_date") -> DataFrame:
    """Type 2 merge of a batch of one or more days.

    For each batch row in day order: a key with no open version opens one
    from that day; an open version with the same values is left alone;
    otherwise the open version ends on that day and a new one opens.  Keys
    absent from the batch stay open, returning to an earlier value is a
    change, closed versions never change, and columns the batch adds are
    accepted (older rows get nulls).  Extra stored columns outside ``values``
    are carried on rows that stay as they are.
    """
    changes = scd2_changes(stored, batch, key, values, day).drop("_stored")
    extra = [c for c in stored.columns if c not in (key, *values, START, END)]
    if extra:
        carried = current_versions(stored).select(key, START, *extra)
        changes = changes.join(carried, [key, START], "left")
    merged = closed_versions(stored).unionByName(changes, allowMissingColumns=True)
    others = [c for c in merged.columns if c not in (key, *values, START, END)]
    return merged.select(key, *values, *others, START, END)


def scd2_new_versions(stored: DataFrame, batch: DataFrame, key: str, values: list[str],
                      day: str = "feed_date") -> DataFrame:
    """Versions the batch opens; empty when the load changes nothing."""
    return scd2_changes(stored, batch, key, values, day).where(~F.col("_stored")).drop("_stored")
