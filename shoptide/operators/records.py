"""Parse, update and aggregate archives of packed records."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    nullif,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from shoptide.functions.evaluation import expand_struct_once, evaluate_once
from shoptide.functions.numbers import parse_integer
from shoptide.functions.packed import (
    CATEGORY_FIELDS,
    DELIMITER,
    get_field_value,
    has_field,
    with_field,
)
from shoptide.operators.touches import summed_counts


def unpack_fields(
    records: DataFrame,
    fields: Mapping[str, str] = CATEGORY_FIELDS,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Add an integer column per field of ``record``, null if the field is missing or not an integer.

    ``fields`` maps field names to output column names.
    """
    raw_values = [
        get_field_value(col("record"), name, delimiter).alias(column)
        for name, column in fields.items()
    ]
    extracted = records.select("*", expand_struct_once(struct(*raw_values)))
    return extracted.withColumns(
        {column: parse_integer(col(column)) for column in fields.values()}
    )


def set_field(
    records: DataFrame, name: str, value: Column | str, delimiter: str = DELIMITER
) -> DataFrame:
    """Set one field, replacing the ``record`` column with ``new_record`` and a ``field_found`` flag."""
    record = col("record")
    return records.withColumns(
        {
            "new_record": with_field(record, name, lit(value), delimiter),
            "field_found": has_field(record, name, delimiter),
        }
    ).drop("record")


def field_inventory(records: DataFrame, delimiter_pattern: str) -> DataFrame:
    """Profile each field name by counting its segments, records, non-null values and integer values.

    Records are split on a regex. As in ``unpack_fields``, a field's first well-formed value in a record is used.
    Fields are deduplicated within each row, so only the counts are shuffled.
    """

    def parse_segment(segment: Column, index: Column) -> Column:
        value = nullif(regexp_extract(segment, r"\A[^=]*+=([^=]++)=*+\z", 1), lit(""))
        name = substring_index(segment, "=", 1).alias("name")
        return struct(
            name,
            value.isNull().alias("lacks_value"),
            index.alias("place"),
            value.alias("value"),
        )

    def flag_first_occurrence(segment: Column, index: Column) -> Column:
        is_first = ~get("segments", index - 1)["name"].eqNullSafe(segment["name"])
        return struct(segment["name"], is_first, when(is_first, segment["value"]))

    segments = sort_array(
        transform(array_remove(split("record", delimiter_pattern), ""), parse_segment)
    )
    return (
        records.select(evaluate_once(segments).alias("segments"))
        .select(
            inline(transform("segments", flag_first_occurrence)).alias(
                "field_name", "wins", "value"
            )
        )
        .groupBy("field_name")
        .agg(
            count("*").alias("segment_count"),
            count_if("wins").alias("record_count"),
            count("value").alias("value_count"),
            count(parse_integer(col("value"))).alias("integer_count"),
        )
    )


def is_complete_report() -> Column:
    """Return whether all four numeric fields of an unpacked category record are non-null."""
    return ~array_contains(
        array(*[col(column).isNull() for column in CATEGORY_FIELDS.values()]), True
    )


def sum_reports_by_category(reports: DataFrame) -> DataFrame:
    """Sum complete, unpacked category records by category."""
    return reports.groupBy("category_id").agg(
        count("*").alias("record_count"), *summed_counts()
    )
