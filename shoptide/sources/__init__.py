"""Data sources: Parquet directories, catalog tables, message topics and sockets."""
