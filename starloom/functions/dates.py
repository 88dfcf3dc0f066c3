"""Invoice time parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute.  Month, day and hour take one or two digits,
# the year four and the minute two; nothing may follow.
INVOICE_TIME_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def hour_of(t: Column) -> Column:
    """The start of a zone-free time's hour, whatever the session's time zone."""
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.day(t), F.hour(t), F.lit(0), F.lit(0))


def parse_invoice_time(c: Column | str) -> Column:
    """Parse trimmed ``M/d/yyyy H:mm`` text to a zone-free timestamp.

    Impossible dates (2/30/2025), hours past 23, minutes past 59, trailing
    seconds, ISO and day-first text all give null.  No session time zone is
    involved.
    """
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    iso = F.regexp_replace(t, "^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    return F.when(t.rlike(INVOICE_TIME_TEXT), iso.try_cast("timestamp_ntz"))
