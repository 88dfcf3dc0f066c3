"""Numbers carried as text in the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,4)"

# A plain decimal number: optional sign, digits, optional fraction.  Commas,
# exponents, words and blanks are not prices.
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# An optional minus sign and ASCII digits only: 3.0, 1e3 and x are not counts.
INTEGER_TEXT = r"^-?[0-9]+\z"


def parse_price(c: Column | str) -> Column:
    """Trimmed text read as an exact decimal; anything else is null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast(PRICE_TYPE))


def parse_quantity(c: Column | str) -> Column:
    """Trimmed text read as a whole number of units; anything else is null."""
    t = F.trim(F.col(c) if isinstance(c, str) else c)
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast("bigint"))
