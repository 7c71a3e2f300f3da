"""The JSON form of an order: ``{"orderId":"x","provinceId":7,"price":100.5}``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_object_keys,
    length,
    lit,
    regexp_replace,
    rtrim,
    struct,
    substr,
    substring_index,
    to_json,
    trim,
    when,
)

_ORDER_SCHEMA = "orderId string, provinceId string, price string, unparsed string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
_WHITE_SPACE = " \t\r\n"
_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# Any character of a JSON field name may be encoded as a Unicode escape.
_FIELD_NAME_PATTERN = "|".join(
    "".join(rf"(?:{char}|\\u(?i:{ord(char):04x}))" for char in name)
    for name in ("orderId", "price")
)
_NUMERIC_FIELD_PATTERN = rf'("(?:{_FIELD_NAME_PATTERN})"\s*+:\s*+)({_NUMBER_PATTERN})'
_CANONICAL_ORDER_PATTERN = rf'\A\{{"orderId":"[^"\\\x00-\x1f]*+","provinceId":{_NUMBER_PATTERN},"price":{_NUMBER_PATTERN}\}}\z'


def parse_order_fields(message: Column) -> Column:
    """Parse the three order fields as strings. ``unparsed`` holds the raw message if it is not a single JSON object.

    Nearly all messages are in the canonical format produced by ``to_order_json``. These take a string-splitting
    fast path, which is several times faster than the JSON parser used as the fallback.
    """
    fast_path_fields = struct(
        substring_index(substring_index(message, '"', 4), '"', -1).alias("orderId"),
        substring_index(substring_index(message, ":", -2), ",", 1).alias("provinceId"),
        substring_index(substring_index(message, ":", -1), "}", 1).alias("price"),
        lit(None).alias("unparsed"),
    )
    # Quote numbers first to preserve precision; the parser would otherwise convert them through a double.
    parsed_fields = from_json(
        regexp_replace(message, _NUMERIC_FIELD_PATTERN, '$1"$2"'),
        _ORDER_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    null_fields = [lit(None).alias(name) for name in ("orderId", "provinceId", "price")]
    return (
        when(message.rlike(_CANONICAL_ORDER_PATTERN), fast_path_fields)
        .when(_is_single_object(message), parsed_fields)
        .otherwise(struct(*null_fields, message.alias("unparsed")))
    )


def to_order_json(order_id: Column, province_id: Column, price: Column) -> Column:
    """Serialize an order to JSON, including null fields. A price with scale 2 is written with one or two decimals."""
    id_fields = struct(order_id.alias("orderId"), province_id.alias("provinceId"))
    json_prefix = rtrim(to_json(id_fields, {"ignoreNullFields": "false"}), lit("}"))
    price_text = coalesce(regexp_replace(price.cast("string"), r"0\z", ""), lit("null"))
    return concat(json_prefix, lit(',"price":'), price_text, lit("}"))


def _is_single_object(message: Column) -> Column:
    """Check whether a message that starts with valid JSON is a single object with no trailing content.

    The parser stops at the end of the first value. With one closing brace that position is unambiguous;
    with several, the object ends at the last brace only if removing that brace makes it unparseable.
    """
    trimmed = trim(message, lit(_WHITE_SPACE))
    truncated = substr(trimmed, lit(1), length(trimmed) - 1)
    ends_at_last_brace = ~truncated.contains("}") | json_object_keys(truncated).isNull()
    return trimmed.startswith("{") & trimmed.endswith("}") & ends_at_last_brace
