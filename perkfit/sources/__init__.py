"""Reading the raw tables with declared schemas, and writing results."""

from perkfit.sources.tables import Tables, load_tables, read_table
from perkfit.sources.sinks import export_csv, read_csv, write_table

__all__ = ["Tables", "load_tables", "read_table", "export_csv", "read_csv", "write_table"]
