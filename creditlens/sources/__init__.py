"""Readers with fixed schemas, parsers for landed JSON and HTML, and table sinks."""

from creditlens.sources.tables import SCHEMAS, read_table

__all__ = ["SCHEMAS", "read_table"]
