"""Column expressions used by the cleaning, loading and reporting jobs."""

from starloom.functions.dates import parse_invoice_time
from starloom.functions.numbers import parse_price, parse_quantity
from starloom.functions.text import (
    COUNTRY_ALIASES,
    blank_as_null,
    clean_description,
    is_upper_text,
    map_aliases,
    words,
)

__all__ = [
    "COUNTRY_ALIASES",
    "blank_as_null",
    "clean_description",
    "is_upper_text",
    "map_aliases",
    "parse_invoice_time",
    "parse_price",
    "parse_quantity",
    "words",
]
