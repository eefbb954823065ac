"""Readers and writers: Parquet tables, CSV files, raw CSV lines, warehouse
tables and search-index bulk files."""
