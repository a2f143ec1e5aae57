"""Fixed schemas, table readers and partitioned stores."""

from tickforge.sources.schemas import (
    BARS_SCHEMA,
    HOLIDAYS_SCHEMA,
    LINEITEM_SCHEMA,
    REQUESTS_SCHEMA,
    TRADES_SCHEMA,
)
from tickforge.sources.tables import read_bars, read_holidays, read_lineitem, read_requests, read_table, read_trades
from tickforge.sources.stores import read_store, write_partitioned

__all__ = [
    "BARS_SCHEMA",
    "HOLIDAYS_SCHEMA",
    "LINEITEM_SCHEMA",
    "REQUESTS_SCHEMA",
    "TRADES_SCHEMA",
    "read_bars",
    "read_holidays",
    "read_lineitem",
    "read_requests",
    "read_store",
    "read_table",
    "read_trades",
    "write_partitioned",
]
