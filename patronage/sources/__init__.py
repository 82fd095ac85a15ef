"""Readers with declared schemas, and the sinks jobs write to."""

from patronage.sources.store import (
    TableMissingError,
    export_csv,
    read_table,
    restore_baseline,
    save_baseline,
    table_exists,
    write_and_reload,
    write_table,
)
from patronage.sources.tables import (
    MissingColumnsError,
    read_cart_events,
    read_clv_predictions,
    read_customer_status,
    read_declared,
    read_feature_snapshot,
    read_log_files,
    read_log_lines,
    read_optional,
    read_purchases,
    table_path,
)

__all__ = [
    "TableMissingError", "export_csv", "read_table", "restore_baseline", "save_baseline",
    "table_exists", "write_and_reload", "write_table", "MissingColumnsError",
    "read_cart_events", "read_clv_predictions", "read_customer_status", "read_declared",
    "read_feature_snapshot", "read_log_files", "read_log_lines", "read_optional", "read_purchases", "table_path",
]
