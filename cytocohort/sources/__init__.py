"""Sources and sinks: stored tables, the versioned store, export lines and CSV output."""

from cytocohort.sources.files import exists, is_complete
from cytocohort.sources.tables import (
    StoreMissing, read_table, read_trial_tables, table_path, scan_counts,
)
from cytocohort.sources.exports import export_lines, read_csv_table, read_export_csv, write_csv

__all__ = [
    "exists", "is_complete", "StoreMissing", "read_table", "read_trial_tables", "table_path",
    "scan_counts", "export_lines", "read_csv_table", "read_export_csv", "write_csv",
]
