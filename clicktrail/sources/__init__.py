"""Reading the event, product and feed tables, and writing named tables."""

from clicktrail.sources.tables import (
    ensure_namespace,
    read_events,
    read_feed,
    read_products,
    read_table,
    shared_dir,
    write_table,
)

__all__ = [
    "ensure_namespace", "read_events", "read_feed", "read_products", "read_table",
    "shared_dir", "write_table",
]
