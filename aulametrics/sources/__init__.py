"""Readers and writers of the operational and warehouse tables."""

from aulametrics.sources.tables import (Ops, empty_tables, load_rows, read_ops,
                                        read_partitioned, read_table, write_table)

__all__ = ["Ops", "empty_tables", "load_rows", "read_ops", "read_partitioned", "read_table",
           "write_table"]
