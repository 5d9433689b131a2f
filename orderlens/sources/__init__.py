"""Inputs: typed store tables, database reads and partner order files."""

from orderlens.sources.store import (SchemaMismatch, StoreTables, conform, load_store_tables,
                                     load_table, store_table_overview, table_path)

__all__ = ["SchemaMismatch", "StoreTables", "conform", "load_store_tables", "load_table",
           "store_table_overview", "table_path"]
