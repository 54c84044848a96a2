"""Readers for the roster sources: Parquet tables and delimited text files."""
from rolespan.sources.tables import RAW_SCHEMAS, SourceTables, read_sources

__all__ = [
    "RAW_SCHEMAS",
    "SourceTables",
    "read_sources",
]
