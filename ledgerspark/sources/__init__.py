"""Sources and sinks: declared schemas, table reads, JDBC reads, report writes."""

from ledgerspark.sources.schemas import FIXED_SIZE_TABLES, SOURCE_SCHEMAS, SOURCE_TABLES
from ledgerspark.sources.tables import SourceTables, read_table

__all__ = ["FIXED_SIZE_TABLES", "SOURCE_SCHEMAS", "SOURCE_TABLES", "SourceTables", "read_table"]
