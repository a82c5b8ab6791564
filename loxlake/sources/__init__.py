"""Scans and sinks: raw feeds, stored tables and message topics."""

from loxlake.sources.feeds import (
    read_delimited, read_feed_table, read_feeds, stamp_lineage, read_calendar,
)
from loxlake.sources.tables import read_table, table_counts, write_table
from loxlake.sources.telemetry import read_messages, read_telemetry

__all__ = ["read_delimited", "read_feed_table", "read_feeds", "stamp_lineage", "read_calendar",
           "read_table", "table_counts", "write_table", "read_messages", "read_telemetry"]
