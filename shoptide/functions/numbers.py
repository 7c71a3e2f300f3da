"""Parsing and formatting of ids and monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, when

PRICE_TYPE = "decimal(18,2)"
TURNOVER_TYPE = "decimal(28,2)"

# Reports group thousands with commas and show up to three decimals, without trailing zeros.
AMOUNT_FORMAT = "#,##0.###"

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_NUMBER_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse ASCII digits with an optional sign. Return null for whitespace-padded, out-of-range or malformed input."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_price(text: Column) -> Column:
    """Parse a price to two decimals, rounding half away from zero. Return null for out-of-range or malformed input."""
    # Exact rescaling of a value such as 1e-99999999 would stall a task for minutes.
    is_near_zero = F.abs(text.try_cast("double")) < 0.001
    return when(
        text.rlike(_NUMBER_PATTERN),
        when(is_near_zero, "0").otherwise(text).try_cast(PRICE_TYPE),
    )


def format_amount(amount: Column) -> Column:
    """Format an amount for reports, e.g. ``1,234.5``, ``301``, ``-0.05``."""
    return call_function("format_number", amount, lit(AMOUNT_FORMAT))
