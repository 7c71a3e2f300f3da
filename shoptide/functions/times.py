"""The shop's time formats: ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd`` and the hour label ``yyyy-MM-dd_HH``.

All strings are in UTC, regardless of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_seconds,
    when,
)

from shoptide.functions.text import split_literal

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3600
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def parse_time(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Return null for other formats and invalid dates."""
    return when(
        text.rlike(rf"{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def parse_date(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd``. Return null for other formats and invalid dates."""
    return when(text.rlike(rf"{_DATE_PATTERN}\z"), text.try_cast("date"))


def instant(text: str) -> Column:
    """Create a timestamp literal from a UTC datetime string. A date-only string means midnight."""
    timestamp_text = text if " " in text else f"{text} 00:00:00"
    return lit(f"{timestamp_text}Z").cast("timestamp")


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``. Negative values round toward negative infinity."""
    return value - pmod(value, lit(step))


def interval_start(timestamp: Column, interval_seconds: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned interval of ``interval_seconds``."""
    return timestamp_seconds(floor_to(unix_seconds(timestamp), interval_seconds))


def utc_date(timestamp: Column) -> Column:
    return _epoch_to_timestamp_ntz(unix_seconds(timestamp)).cast("date")


def format_timestamp_ntz(timestamp_ntz: Column) -> Column:
    """Format a timestamp without time zone as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring_index(timestamp_ntz.cast("string"), ".", 1)


def format_epoch_second(epoch_second: Column) -> Column:
    """Format epoch seconds as ``yyyy-MM-dd HH:mm:ss``."""
    return _epoch_to_timestamp_ntz(epoch_second).cast("string")


def format_time(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return format_epoch_second(unix_seconds(timestamp))


def format_hour(timestamp: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd_HH``."""
    return translate(substring_index(format_time(timestamp), ":", 1), " ", "_")


def hour_label(text: Column) -> Column:
    """Extract the hour label from a timestamp string without validating it. Return ``''`` if there is no hour."""
    parts = split_literal(text, " ")
    time_part = get(parts, 1)
    label = concat(get(parts, 0), lit("_"), substring_index(time_part, ":", 1))
    return when(~time_part.rlike(r"\A:+\z"), label).otherwise("")


def _epoch_to_timestamp_ntz(epoch_second: Column) -> Column:
    return timestamp_add(
        "SECOND", epoch_second, lit("1970-01-01").cast("timestamp_ntz")
    )
