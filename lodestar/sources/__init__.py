"""Table readers and writers."""

from lodestar.sources.sinks import read_written, write_table
from lodestar.sources.tables import SCHEMAS, read_table, table_path

__all__ = ["SCHEMAS", "read_table", "table_path", "write_table", "read_written"]
