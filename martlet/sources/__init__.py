"""Reading the source tables, storing tables, and CSV export and import."""

from martlet.sources.tables import SourceTables, SchemaMismatch, read_source, read_sources
from martlet.sources.store import dataset_root, read_stored, shared_root, write_table

__all__ = [
    "SchemaMismatch",
    "SourceTables",
    "dataset_root",
    "read_source",
    "read_sources",
    "read_stored",
    "shared_root",
    "write_table",
]
