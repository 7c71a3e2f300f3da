"""Time-ordered window operators that avoid processing all rows of a key in a single task.

Each key's rows are bucketed into short time spans that are sorted independently. Only boundary values are
combined across spans, and the result is equivalent to a single window partitioned by the key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    lead,
    lit,
    row_number,
    stack,
    struct,
    when,
)

from shoptide.functions.times import SECONDS_PER_MINUTE, floor_to

SPAN_SECONDS = 15 * SECONDS_PER_MINUTE

_BUCKETS_PER_WINDOW = 120


def with_next_value(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add the next row's ``value_col`` per key, ordered by ``second`` then ``value_col``; null for the last row.

    Rows must be unique on ``key``, ``second`` and ``value_col``, and ``value_col`` must be non-null.
    """
    span_window = Window.partitionBy(key, "_span").orderBy("second", value_col)
    with_lead = _with_span(df).withColumns(
        {
            output_col: lead(value_col).over(span_window),
            "_opens_span": row_number().over(span_window) == 1,
        }
    )
    is_last_in_span = col(output_col).isNull()
    cross_span_lead = lead(value_col).over(
        Window.partitionBy(key).orderBy("second", value_col)
    )
    boundary_rows = with_lead.filter(col("_opens_span") | is_last_in_span).withColumn(
        "_across", cross_span_lead
    )

    inner_rows = with_lead.filter(~is_last_in_span).select(*df.columns, output_col)
    return inner_rows.union(
        boundary_rows.filter(is_last_in_span).select(*df.columns, "_across")
    )


def with_asof_value(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    *,
    later: bool = False
) -> DataFrame:
    """Add the nearest non-null ``value_col`` from a strictly earlier (or later) ``second`` with the same keys.

    This is an as-of self-join. Ties within a second go to the smallest value.
    """
    direction, time_sort_key = (desc, col("second")) if later else (asc, -col("second"))
    nearest = F.min(when(col(value_col).isNotNull(), struct(time_sort_key, value_col)))

    def build_preceding_window(order_col: str, *partition_cols: str) -> WindowSpec:
        window = Window.partitionBy(*partition_cols).orderBy(direction(order_col))
        return window.rangeBetween(Window.unboundedPreceding, -1)

    bucketed = _with_span(df)
    cross_span_values = (
        bucketed.groupBy(*keys, "_span")
        .agg(nearest.alias("_edge"))
        .select(
            *keys,
            "_span",
            F.min("_edge")
            .over(build_preceding_window("_span", *keys))[value_col]
            .alias("_outside")
        )
        .filter(col("_outside").isNotNull())
    )
    in_span_value = nearest.over(build_preceding_window("second", *keys, "_span"))[
        value_col
    ]
    joined = bucketed.join(cross_span_values, [*keys, "_span"], "left")
    return joined.select(
        *df.columns, coalesce(in_span_value, "_outside").alias(output_col)
    )


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    bucket_width: int,
    output_col: str,
) -> DataFrame:
    """Add the cumulative sum of ``value_col`` per key, ordered by ``time_col`` and including ties.

    Rows are sorted only within time buckets of ``bucket_width``. The per-key window processes one total per bucket.
    """
    bucketed = df.withColumn("_tick", floor_to(col(time_col), bucket_width))
    cumulative_total = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_tick"))
    bucket_totals = bucketed.groupBy(*keys, "_tick").agg(
        F.sum(value_col).alias("_total")
    )
    offsets = bucket_totals.select(
        *keys, "_tick", (cumulative_total - col("_total")).alias("_opening")
    )
    in_bucket_sum = F.sum(value_col).over(
        Window.partitionBy(*keys, "_tick").orderBy(time_col)
    )
    return bucketed.join(offsets, [*keys, "_tick"]).select(
        *df.columns, (col("_opening") + in_bucket_sum).alias(output_col)
    )


def with_trailing_sum(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    lookback: int,
    output_col: str,
) -> DataFrame:
    """Add the rolling sum of ``value_col`` per key, from ``time_col - lookback`` to ``time_col`` inclusive.

    Each value is added to a running sum at its time and subtracted when it leaves the window. Spark would recompute
    a sliding frame for every row, which is quadratic for a hot key, and sort the whole key in a single task.
    """
    deltas = stack(
        lit(2),
        lit(True),
        time_col,
        value_col,
        lit(False),
        col(time_col) + lookback + 1,
        -col(value_col),
    ).alias("_enters", "_time", "_change")
    bucket_width = max(lookback // _BUCKETS_PER_WINDOW, 1)
    running_sums = with_running_sum(
        df.select("*", deltas), [key], "_time", "_change", bucket_width, output_col
    )
    return running_sums.filter("_enters").select(*df.columns, output_col)


def _with_span(df: DataFrame) -> DataFrame:
    return df.withColumn("_span", floor_to(col("second"), SPAN_SECONDS))
