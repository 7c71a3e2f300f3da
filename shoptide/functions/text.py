"""Splitting, missing-value checks and padding for string columns."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    length,
    lit,
    regexp_replace,
    rtrim,
    split,
    when,
)

# Sentinel string that upstream writers use for missing values.
NULL_TEXT = "null"

# Standalone punctuation tokens excluded from the filtered word counts.
STOP_TOKENS = (".", "?", "@", "#", "$", "!", ",", "=", "*", "%")


def split_literal(text: Column, delimiter: str) -> Column:
    """Split on a literal delimiter and drop trailing empty strings. Null or empty input returns an empty array."""
    pattern = delimiter if delimiter == " " else re.escape(delimiter)
    if len(delimiter) == 1:
        trimmed = rtrim(text, lit(delimiter))
    else:
        trimmed = regexp_replace(text, rf"(?:{pattern})++\z", "")
    return when(trimmed != "", split(trimmed, pattern)).otherwise(array())


def words(text: Column) -> Column:
    """Tokenize on single spaces. An empty string yields one empty token; a string of only spaces yields none."""
    return when(text == "", array(text)).otherwise(split_literal(text, " "))


def is_empty(text: Column) -> Column:
    return text.isNull() | (text == "")


def is_populated(text: Column) -> Column:
    """Check whether a string holds a value. The literal string ``null`` is neither empty nor populated."""
    return text.isNotNull() & ~text.isin("", NULL_TEXT)


def populated_or_null(text: Column) -> Column:
    return when(is_populated(text), text)


def trim_commas(text: Column) -> Column:
    """Remove at most one leading and one trailing comma."""
    return regexp_replace(text, r"\A,|,\z", "")


def pad_code(code: Column) -> Column:
    """Prepend one zero to a code unless it has exactly two characters. Codes are never truncated."""
    text = code.cast("string")
    return when(length(text) == 2, text).otherwise(concat(lit("0"), text))
