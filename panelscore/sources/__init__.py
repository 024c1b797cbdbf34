"""Readers for the stored tables and landed API pages."""

from panelscore.sources.tables import TABLE_SCHEMAS, read_table

__all__ = ["TABLE_SCHEMAS", "read_table"]
