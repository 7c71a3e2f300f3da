"""Output sinks: Parquet tables, live tables updated by streams, key-value hashes and the console."""
