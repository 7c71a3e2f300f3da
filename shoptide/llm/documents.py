"""Helpers for applying UDFs to document text and adding the results as columns."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    when,
    xxhash64,
)

from shoptide.llm.texts import slice_by_bytes
from shoptide.operators.skew import fits_broadcast
from shoptide.workspace import unique_name

BATCH_BYTES = 1 << 20


def valid_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 sequences replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string")).alias("text")


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Apply a vectorised function to the ``text`` column in batches of about ``batch_bytes`` to bound memory usage."""

    @arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_bytes(texts, batch_bytes):
                yield func(texts[batch_slice])

    return process_batches(valid_text())


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    struct_col = unique_name("result")
    return flatten_struct(docs.withColumn(struct_col, struct_expr), struct_col)


def flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    """Flatten a struct column into top-level columns, replacing existing columns with the same names."""
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def document_key() -> Column:
    """Build a composite key that handles duplicate and null IDs. Keys sort by ID, nulls last; identical rows share a key."""
    return struct(
        col("doc_id").isNull().alias("unnamed"),
        coalesce(col("doc_id").cast("bigint"), lit(0)).alias("id"),
        xxhash64("text").alias("text_hash"),
    ).alias("doc")


def doc_id_from_key(key_col: str) -> Column:
    """Extract the ``doc_id`` from a ``document_key`` column."""
    return when(~col(key_col)["unnamed"], col(key_col)["id"])


def join_lookup(
    df: DataFrame,
    join_key: Column | str,
    lookup: DataFrame,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Join on ``join_key`` and the first column of ``lookup``, adding the matching row as the struct ``output_col``.

    ``lookup`` should be materialized and narrow. It is broadcast if its measured size allows. Otherwise it is the
    build side of a shuffle hash join, so text is never sorted and adaptive query execution can split skewed keys.
    If ``join_key`` is a column name, a later ``groupBy`` on that column needs no additional shuffle.
    """
    if isinstance(join_key, Column):
        temp_key_col = unique_name("key")
        return join_lookup(
            df.withColumn(temp_key_col, join_key), temp_key_col, lookup, output_col, how
        ).drop(temp_key_col)
    strategy = "broadcast" if fits_broadcast(lookup) else "shuffle_hash"
    keyed_lookup = lookup.select(
        col(lookup.columns[0]).alias(join_key), struct("*").alias(output_col)
    ).hint(strategy)
    return df.join(keyed_lookup, join_key, how)
