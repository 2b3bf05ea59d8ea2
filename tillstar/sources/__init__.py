"""Readers and writers for workbooks, CSV exports, Parquet tables and versioned publications."""
