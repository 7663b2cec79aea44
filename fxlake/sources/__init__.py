"""Table readers and the history store layout."""

from fxlake.sources.tables import history_scan, read_table, table_path, tolerant_scan

__all__ = ["history_scan", "read_table", "table_path", "tolerant_scan"]
