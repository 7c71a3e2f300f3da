"""Packed records: delimited ``name=value`` segments. For duplicate names, the first occurrence takes precedence."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    regexp_extract,
    regexp_extract_all,
    when,
)

from shoptide.functions.text import split_literal

DELIMITER = "|"
# Regex matching the delimiter and any surrounding spaces.
PADDED_DELIMITER_PATTERN = " *[|] *"

# Maps the field names of a category report record to column names, in output order.
CATEGORY_FIELDS = {
    "categoryid": "category_id",
    "clickCount": "click_count",
    "orderCount": "order_count",
    "payCount": "pay_count",
}


def pack_fields(fields: Mapping[str, str], delimiter: str = DELIMITER) -> Column:
    """Serialize columns into a packed record. ``fields`` maps field names to column names."""
    segments = [
        concat(lit(f"{name}="), col(column).cast("string"))
        for name, column in fields.items()
    ]
    return concat_ws(delimiter, *segments)


def get_field_value(record: Column, name: str, delimiter: str = DELIMITER) -> Column:
    """Extract the value from the first segment with this name and exactly one non-empty value, or return null.

    For example, ``a=|a=3`` returns 3, ``a=1=`` returns 1 and ``a=1=2`` returns null.
    """
    delimiter_pattern = _escape_regex(delimiter)
    value_pattern = rf"((?:(?!{delimiter_pattern})[^=])++)"
    segment_pattern = rf"(?:\A|{delimiter_pattern}){_escape_regex(name)}={value_pattern}=*+(?:{delimiter_pattern}|\z)"
    return get(regexp_extract_all(record, lit(segment_pattern), 1), 0)


def has_field(record: Column, name: str, delimiter: str = DELIMITER) -> Column:
    """Check whether the record contains the field, with or without a value."""
    padded = concat(lit(delimiter), record, lit(delimiter))
    contains_name = padded.contains(f"{delimiter}{name}=") | padded.contains(
        f"{delimiter}{name}{delimiter}"
    )
    return record.isNotNull() & contains_name


def with_field(
    record: Column, name: str, value: Column, delimiter: str = DELIMITER
) -> Column:
    """Update the first occurrence of a field and drop trailing empty segments. A missing field is not added."""
    delimiter_pattern = _escape_regex(delimiter)
    trimmed = when(
        record.isNotNull(), array_join(split_literal(record, delimiter), delimiter)
    )
    pattern = rf"(?s)\A(|.*?{delimiter_pattern}){_escape_regex(name)}(?:=(?:(?!{delimiter_pattern}).)*+)?((?:{delimiter_pattern}.*)?)\z"
    prefix = regexp_extract(trimmed, pattern, 1)
    suffix = regexp_extract(trimmed, pattern, 2)
    updated = concat(
        prefix, lit(f"{name}="), coalesce(value.cast("string"), lit("")), suffix
    )
    return when(has_field(record, name, delimiter), updated).otherwise(trimmed)


def _escape_regex(text: str) -> str:
    """Escape a literal string for use in a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
