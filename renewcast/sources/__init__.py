"""Reading the membership exports and writing result tables."""

from renewcast.sources.tables import ExportTables, read_folder, read_table

__all__ = ["ExportTables", "read_folder", "read_table"]
