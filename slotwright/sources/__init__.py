"""Readers and writers for the store tables and request logs."""

from slotwright.sources.schemas import TABLES
from slotwright.sources.tables import SchemaMismatch, read_log, read_table, read_tables

__all__ = ["TABLES", "SchemaMismatch", "read_log", "read_table", "read_tables"]
