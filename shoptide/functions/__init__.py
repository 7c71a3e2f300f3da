"""Column expressions for the shop's data formats, using only built-in Spark functions (no Python UDFs)."""
