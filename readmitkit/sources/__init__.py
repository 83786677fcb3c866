"""Readers and writers."""

from readmitkit.sources.tables import (
    distinct_encounters,
    read_encounters,
    read_table,
    table_path,
)

__all__ = ["distinct_encounters", "read_encounters", "read_table", "table_path"]
