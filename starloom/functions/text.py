"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country spellings used by the shop's customer files, mapped to the names of
# the country service.  Matching is exact and case-sensitive.
COUNTRY_ALIASES = {
    "EIRE": "Ireland",
    "USA": "United States",
    "RSA": "South Africa",
}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_as_null(c: Column | str) -> Column:
    """Trim spaces from both ends; an empty result becomes null."""
    t = F.trim(_col(c))
    return F.when(t != F.lit(""), t)


def map_aliases(c: Column | str, aliases: dict[str, str] = COUNTRY_ALIASES) -> Column:
    """Replace exact alias spellings; every other value passes through."""
    c = _col(c)
    if not aliases:
        return c
    out = None
    for alias, name in aliases.items():
        out = (F.when(c == alias, F.lit(name)) if out is None
               else out.when(c == alias, F.lit(name)))
    return out.otherwise(c)


def is_upper_text(c: Column | str) -> Column:
    """At least one ASCII capital or digit and no ASCII lower-case letter.

    Accented letters count as neither, so ``CAFÉ`` passes and ``???`` fails.
    A null gives null, which filters treat as false.
    """
    c = _col(c)
    return c.rlike("[A-Z0-9]") & ~c.rlike("[a-z]")


def clean_description(c: Column | str) -> Column:
    """Remove every double quote, then trim spaces; inner spaces stay."""
    return F.trim(F.regexp_replace(_col(c), '"', ""))


def words(c: Column | str) -> Column:
    """Split on single spaces, so a double space gives an empty word."""
    return F.split(_col(c), " ", -1)
