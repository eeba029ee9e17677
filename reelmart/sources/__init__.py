"""Data sources: source schemas, Parquet tables, the landing directory and its CSV feeds."""
