"""Profiling, validation and type conversion for the raw tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    size,
    struct,
    substring_index,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from shoptide.functions.evaluation import evaluate_once
from shoptide.functions.text import (
    NULL_TEXT,
    is_empty,
    is_populated,
    split_literal,
    trim_commas,
)
from shoptide.functions.times import (
    format_time,
    format_timestamp_ntz,
    hour_label,
    parse_date,
    parse_time,
)
from shoptide.operators.skew import flag_first
from shoptide.operators.visits import parse_list_ids, session_or_null
from shoptide.sources.schemas import VISITS

CATEGORY_LISTS = ("order_category_ids", "pay_category_ids")


def profile_missing_values(df: DataFrame) -> DataFrame:
    """Count the empty, literal ``"null"`` and populated values of every string column in a single pass."""
    profiles = [
        struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(is_empty(df[name])).alias("empty_count"),
            count_if(df[name] == NULL_TEXT).alias("null_text_count"),
            count_if(is_populated(df[name])).alias("populated_count"),
        )
        for name, data_type in df.dtypes
        if data_type == "string"
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def trim_list_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Remove one leading and one trailing comma from each of the list columns."""
    return df.withColumns({name: trim_commas(col(name)) for name in columns})


def with_formatted_time(df: DataFrame, column: str) -> DataFrame:
    """Derive ``visit_date`` and ``action_time`` strings from a timestamp column, with or without a time zone."""
    has_timezone = dict(df.dtypes)[column] == "timestamp"
    formatted = (
        format_time(col(column)) if has_timezone else format_timestamp_ntz(col(column))
    )
    return df.withColumns(
        {"visit_date": substring_index(formatted, " ", 1), "action_time": formatted}
    )


def compare_times(df: DataFrame, column: str, other: Column | str) -> DataFrame:
    """Add the strict comparisons ``is_before`` and ``is_after``, which are null if either time can't be parsed.

    ``other`` is a string literal or string column in the log's time format, or a timestamp column.
    """
    time = _as_timestamp(df, col(column))
    other_time = _as_timestamp(df, lit(other))
    return df.withColumns(
        {"is_before": time < other_time, "is_after": time > other_time}
    )


def with_elapsed_seconds(
    df: DataFrame, start_column: str, end_column: str
) -> DataFrame:
    """Add the signed difference in whole seconds between two columns, each a string or a timestamp."""
    start_time = _as_timestamp(df, col(start_column))
    end_time = _as_timestamp(df, col(end_column))
    return df.withColumn(
        "elapsed_seconds", unix_seconds(end_time) - unix_seconds(start_time)
    )


def traffic_by_hour(visits: DataFrame) -> DataFrame:
    """Count actions, sessions and users per hour label. Unparseable times get their own labels."""
    session_counts = visits.groupBy(
        hour_label(col("action_time")).alias("date_hour"),
        session_or_null().alias("session_id"),
        "user_id",
    ).count()
    return session_counts.groupBy("date_hour").agg(
        F.sum("count").alias("action_count"),
        count_distinct("session_id").alias("session_count"),
        count_distinct("user_id").alias("user_count"),
    )


def with_validation_status(visits: DataFrame) -> DataFrame:
    """Add a ``status`` column with each raw visit's first validation error, or null if the visit is valid."""
    has_invalid_order_list, has_invalid_pay_list = map(
        _has_invalid_list_element, CATEGORY_LISTS
    )
    validation_error = (
        when(parse_date(col("visit_date")).isNull(), "bad_date")
        .when(parse_time(col("action_time")).isNull(), "bad_time")
        .when(~is_populated(col("session_id")), "no_session")
        .when(col("user_id").isNull(), "no_user")
        .when(has_invalid_order_list | has_invalid_pay_list, "bad_list")
    )
    return visits.select(*VISITS, evaluate_once(validation_error).alias("status"))


def flag_duplicates(visits: DataFrame) -> DataFrame:
    """Mark the earliest of rows that differ only in ``received_at`` as ``loaded`` and its duplicates as ``repeat``."""
    dedup_columns = [name for name in VISITS if name != "received_at"]
    # Sorting by the hash first avoids most column-by-column comparisons.
    hashed = visits.withColumn("content_hash", xxhash64(*dedup_columns))
    flagged = flag_first(
        hashed, ["content_hash", *dedup_columns], "received_at", "is_first"
    )
    return flagged.select(
        *VISITS, when(col("is_first"), "loaded").otherwise("repeat").alias("status")
    )


def _has_invalid_list_element(column: str) -> Column:
    return size(split_literal(col(column), ",")) > zeroifnull(
        array_size(parse_list_ids(column))
    )


def _as_timestamp(df: DataFrame, time: Column) -> Column:
    [(_, data_type)] = df.select(time).dtypes
    return parse_time(time) if data_type == "string" else time
