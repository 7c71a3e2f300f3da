"""Top-N and ranking operators that avoid sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from shoptide.workspace import materialize

SortOrder = Sequence[Column | str]


def argmax(value_col: str, *weight_cols: str) -> Column:
    """Aggregate to the non-null value with the largest weights, compared in order. Ties go to the smallest value."""
    sort_key = struct(*[-col(weight_col) for weight_col in weight_cols], value_col)
    return F.min(when(col(value_col).isNotNull(), sort_key))[value_col]


def top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. The limit is applied before the unpartitioned window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .select(F.row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*")
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies the limit in each task before the shuffle, so a very large group costs no more to
    shuffle than a small one.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    other_cols = [name for name in df.columns if name not in group_cols]
    return df.select(*group_cols, row_number.alias(rank_col), *other_cols).filter(
        col(rank_col) <= n
    )


def with_global_row_number(
    df: DataFrame, order_by: SortOrder, rank_col: str
) -> DataFrame:
    """Add a 1-based global row number, using a range-partitioned sort and per-partition offsets."""
    position_cols = {
        "_partition": spark_partition_id(),
        "_position": monotonically_increasing_id(),
    }
    sorted_df = materialize(df.orderBy(*order_by).withColumns(position_cols))
    partition_stats = (
        sorted_df.groupBy("_partition").agg(F.min("_position"), count("*")).collect()
    )

    offsets, preceding_rows = [0], 0
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets += [0] * (partition_id + 1 - len(offsets))
        offsets[partition_id] = preceding_rows + 1 - first_position
        preceding_rows += row_count

    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_partition")]
    return sorted_df.select((col("_position") + offset).alias(rank_col), *df.columns)
