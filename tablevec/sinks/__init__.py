"""Record sinks: Parquet tables with upserts, external vector stores and backups."""
