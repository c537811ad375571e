"""Readers: Parquet tables, landing CSV files held in a table, and CSV files on disk."""
