"""Declared table schemas, readers and writers for the shop tables."""

from tillsight.sources.schemas import SCHEMAS, TIME_COLUMNS
from tillsight.sources.tables import load, read_table

__all__ = ["SCHEMAS", "TIME_COLUMNS", "load", "read_table"]
