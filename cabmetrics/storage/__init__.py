"""Table writes, catalog registration and write reconciliation."""

from cabmetrics.storage.tables import (
    WriteCheck,
    publish_table,
    read_table_name,
    read_table_path,
    reconcile_write,
    register_table,
    write_evolving_schema,
    write_partitioned,
)

__all__ = [
    "WriteCheck",
    "publish_table",
    "read_table_name",
    "read_table_path",
    "register_table",
    "write_partitioned",
]
