"""Readers for the raw inputs: parquet tables and fixed-width record files."""

from floodcast.sources.tables import read_table

__all__ = ["read_table"]
