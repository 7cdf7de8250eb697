"""Load data into typed tables: validated bulk loads, serial keys, and SQL dump and restore."""
