"""Readers and writers for the project's tables and file formats."""

from pairlab.sources.tables import Inputs, load_inputs, read_table, table_path

__all__ = ["Inputs", "load_inputs", "read_table", "table_path"]
