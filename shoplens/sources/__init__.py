"""Readers, parsers and sinks."""

from shoplens.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
