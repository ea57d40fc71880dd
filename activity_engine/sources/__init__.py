"""Readers and writers: Parquet tables, CSV files and CSV export lines."""
