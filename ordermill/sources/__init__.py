"""Data sources and sinks: folders, databases, catalogs, CSV files and JSON reports."""
