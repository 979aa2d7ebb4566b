"""Readers and writers for files, data lakes, catalog tables, databases and external systems."""
