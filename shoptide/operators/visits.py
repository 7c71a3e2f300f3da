"""Shared column expressions and filters for the visit log: clicks, searches, timestamps and sessions."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    col,
    lit,
    lower,
    regexp_extract_all,
    trim,
    unix_seconds,
    when,
)

from shoptide.functions.evaluation import evaluate_once
from shoptide.functions.text import is_populated, populated_or_null
from shoptide.functions.times import parse_date, parse_time

Item = Literal["category", "product"]

_LIST_ID_PATTERN = r"(?<![^,])[+-]?[0-9]++(?![^,])"


def clicked_id(item: Item = "category") -> Column:
    """Return the clicked ID, or null. The log encodes "no click" as either null or 0."""
    click_id = col(f"click_{item}_id")
    return when(click_id != 0, click_id)


def parse_list_ids(column: str) -> Column:
    """Parse the IDs in a comma-separated list, keeping duplicates and 0. Invalid tokens are skipped."""
    return array_compact(_parse_list_numbers(column))


def has_list_id(column: str) -> Column:
    """Return whether a comma-separated list contains at least one valid ID."""
    return array_max(_parse_list_numbers(column)).isNotNull()


def normalized_keyword() -> Column:
    """Return the lowercased, trimmed search keyword, or null if the row is not a search."""
    return populated_or_null(trim(lower("search_keyword")))


def session_or_null() -> Column:
    """Return ``session_id``, or null if it is blank."""
    return populated_or_null(col("session_id"))


def filter_date_range(visits: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Filter to an inclusive date range. Comparing the stored strings allows partition and row group pruning."""
    return visits.filter(col("visit_date").between(start_date, end_date))


def filter_received_between(
    df: DataFrame, since: Column | None, until: Column | None
) -> DataFrame:
    """Keep rows received from ``since`` (inclusive) to ``until`` (exclusive). ``None`` means unbounded."""
    if since is not None:
        df = df.filter(col("received_at") >= since)
    if until is not None:
        df = df.filter(col("received_at") < until)
    return df


def filter_clicks(visits: DataFrame, item: Item = "category") -> DataFrame:
    """Keep click rows and add the clicked ID as ``category_id`` or ``product_id``."""
    click_id = col(f"click_{item}_id")
    return visits.filter(click_id != 0).withColumn(f"{item}_id", click_id)


def filter_identified_users(visits: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``user_id``, whether or not the user is registered."""
    return visits.filter(col("user_id").isNotNull())


def filter_valid_dates(df: DataFrame) -> DataFrame:
    """Keep rows with a valid ``visit_date`` and convert it to a date."""
    parsed = df.withColumn("visit_date", evaluate_once(parse_date(col("visit_date"))))
    return parsed.filter(col("visit_date").isNotNull())


def filter_valid_times(visits: DataFrame) -> DataFrame:
    """Keep rows with a valid ``action_time`` and add its Unix timestamp as ``second``."""
    epoch_second = unix_seconds(parse_time(col("action_time")))
    return visits.withColumn("second", evaluate_once(epoch_second)).filter(
        col("second").isNotNull()
    )


def filter_valid_sessions(visits: DataFrame) -> DataFrame:
    """Keep rows with a non-blank ``session_id`` and a valid ``action_time``."""
    return filter_valid_times(visits.filter(is_populated(col("session_id"))))


def _parse_list_numbers(column: str) -> Column:
    """Parse the integer tokens in a list, returning null for any that overflow 64 bits."""
    return regexp_extract_all(column, lit(_LIST_ID_PATTERN), 0).try_cast(
        "array<bigint>"
    )
