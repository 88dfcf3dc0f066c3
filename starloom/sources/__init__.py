"""Feed readers, the country lookup, snapshot tables and report exports."""

from starloom.sources.countries import COUNTRY_SCHEMA, country_lookup, read_countries
from starloom.sources.feeds import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PRODUCT_FEED,
    read_csv_files,
    read_feed,
)

__all__ = [
    "COUNTRY_SCHEMA",
    "CUSTOMER_FEED",
    "ORDER_FEED",
    "PRODUCT_FEED",
    "country_lookup",
    "read_countries",
    "read_csv_files",
    "read_feed",
]
