"""Typed table specs, scans, CSV loading and catalog sinks."""

from quarry.sources.schemas import TABLES, TableSpec, spec
from quarry.sources.tables import conform_schema, read_table, read_tables

__all__ = ["TABLES", "TableSpec", "spec", "conform_schema", "read_table", "read_tables"]
