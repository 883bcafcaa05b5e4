"""Readers and writers for datasets, tables, CSV files, exports and shared scratch storage."""
