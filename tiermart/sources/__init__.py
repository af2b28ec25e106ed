"""Sources and sinks: feed schemas, CSV and Parquet readers, the layered warehouse store."""

from tiermart.sources.feeds import (
    FEED_NAMES,
    read_feed_table,
    read_feed_tables,
    read_inferred_csv,
    read_typed_csv,
)
from tiermart.sources.schemas import BRONZE_SCHEMAS
from tiermart.sources.warehouse import Warehouse

__all__ = [
    "BRONZE_SCHEMAS",
    "FEED_NAMES",
    "Warehouse",
    "read_feed_table",
    "read_feed_tables",
    "read_inferred_csv",
    "read_typed_csv",
]
