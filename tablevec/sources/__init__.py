"""Data sources: Parquet folders, catalog tables, SQL databases and CSV extracts."""
