"""Streaming jobs that incrementally update warehouse tables as source files arrive.

Each job processes the data that has arrived since its last run in ``warehouse_dir``, then stops. Late data
is always accepted, so there are no watermarks and no state store: all state is kept in the tables.
"""

from starmill.streaming.medals import stream_medal_star
from starmill.streaming.rates import stream_rate_upsert
from starmill.streaming.sales import stream_file_intake, stream_sales_reason_load

__all__ = [
    "stream_file_intake",
    "stream_medal_star",
    "stream_rate_upsert",
    "stream_sales_reason_load",
]
