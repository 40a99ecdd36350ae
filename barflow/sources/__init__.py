"""Data sources and sinks: Parquet directories, catalog tables, the quote service and SQL databases."""
