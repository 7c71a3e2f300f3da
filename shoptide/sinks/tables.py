"""Parquet sinks for batch jobs and append-only micro-batches."""

from pyspark.sql import DataFrame


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Fail if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(rows: DataFrame, path: str, column: str) -> None:
    """Overwrite only the partitions present in ``rows``, using dynamic partition overwrite."""
    writer = rows.hint("rebalance", column).write.partitionBy(column)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)


def replace_partition(
    rows: DataFrame, path: str, column: str, value: str | int
) -> DataFrame:
    """Overwrite a single partition with ``rows``, even if empty, and read it back."""
    partition_path = f"{path}/{column}={value}"
    rows.write.mode("overwrite").parquet(partition_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(partition_path)
