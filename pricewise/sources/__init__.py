"""Declared schemas, table readers and writers, and the job workspace."""

from pricewise.sources.schemas import RAW_TABLES
from pricewise.sources.tables import (
    load_raw_tables,
    path_exists,
    read_or,
    read_raw,
    read_table,
    spread,
    table_path,
    table_written,
    to_records,
    write_csv,
    write_parquet,
)
from pricewise.sources.workspace import Workspace, workspace_for

__all__ = [
    "RAW_TABLES",
    "Workspace",
    "load_raw_tables",
    "path_exists",
    "read_or",
    "read_raw",
    "read_table",
    "spread",
    "table_path",
    "table_written",
    "to_records",
    "workspace_for",
    "write_csv",
    "write_parquet",
]
