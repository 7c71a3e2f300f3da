"""Category reports as packed ``name=value`` records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.packed import (
    CATEGORY_FIELDS,
    DELIMITER,
    PADDED_DELIMITER_PATTERN,
)
from shoptide.jobs.archive_ranking import rank_archive
from shoptide.jobs.category_export import export_counts, read_exports
from shoptide.operators.categories import with_packed_record
from shoptide.operators.records import field_inventory, set_field, unpack_fields
from shoptide.operators.touches import count_touches
from shoptide.plans import sql_terms as sql
from shoptide.sinks.tables import write_table
from shoptide.sources.tables import load_table
from shoptide.workspace import run_folder

# Dates of successive export runs. The last date is repeated to simulate a retry after a failed nightly run.
EXPORT_RUNS = ("2017-10-19", "2017-10-25", "2017-10-25")


def pack_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each category's counts as one packed record."""
    counts = count_touches(load_table(spark, data_dir, "user_visits"))
    return with_packed_record(counts).select("category_id", "record")


PACK_FIELDS_SQL = f"SELECT category_id, {sql.PACKED_RECORD} AS record FROM {sql.category_counts('user_visits')}"


def stamp_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export category counts for each run date. A rerun overwrites only that date's export."""
    visits = load_table(spark, data_dir, "user_visits")
    path = run_folder(spark, "category_export")
    for run_date in EXPORT_RUNS:
        export_counts(visits, path, run_date)
    return read_exports(spark, path)


STAMP_RUN_DATE_SQL = f"""
    WITH covered AS (
        SELECT * FROM user_visits JOIN (SELECT DISTINCT unnest({list(EXPORT_RUNS)}) AS run_date)
        ON {sql.ARRIVAL} < run_date::TIMESTAMP
    )
    SELECT run_date, category_id, {sql.PACKED_RECORD} AS record FROM {sql.category_counts("covered", "run_date")}"""


def packed_field_inventory(
    spark: SparkSession,
    data_dir: str,
    delimiter_pattern: str = PADDED_DELIMITER_PATTERN,
) -> DataFrame:
    """Profile the fields in the archived records, counting how often each occurs and has a valid value."""
    return field_inventory(
        load_table(spark, data_dir, "packed_records"), delimiter_pattern
    )


PACKED_FIELD_INVENTORY_SQL = f"""
    WITH segments AS (
        SELECT record_id, unnest(pieces) AS segment, generate_subscripts(pieces, 1) AS place
        FROM (SELECT record_id, regexp_split_to_array(record, '{PADDED_DELIMITER_PATTERN}') AS pieces FROM packed_records)
    ), fields AS (
        SELECT split_part(segment, '=', 1) AS field_name, count(*) AS segments,
               first(split_part(segment, '=', 2) ORDER BY place) FILTER (len({sql.split_list("segment", "=")}) = 2) AS value
        FROM segments WHERE segment <> '' GROUP BY record_id, field_name
    )
    SELECT field_name, sum(segments)::BIGINT AS segment_count, count(*) AS record_count,
           count(value) AS value_count, count({sql.parse_integer("value")}) AS integer_count
    FROM fields GROUP BY field_name"""


def extract_packed_fields(
    spark: SparkSession,
    data_dir: str,
    fields: Mapping[str, str] = CATEGORY_FIELDS,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Parse the fields of the archived records into typed columns."""
    records = load_table(spark, data_dir, "packed_records")
    return unpack_fields(records, fields, delimiter).select(
        "record_id", *fields.values()
    )


EXTRACT_PACKED_FIELDS_SQL = f"""
    WITH segments AS (
        SELECT record_id, unnest(string_split(record, '|')) AS segment,
               generate_subscripts(string_split(record, '|'), 1) AS place
        FROM packed_records
    ), winners AS (
        SELECT record_id, parts[1] AS field, {sql.parse_integer("parts[2]")} AS number
        FROM (SELECT *, {sql.split_list("segment", "=")} AS parts FROM segments) WHERE len(parts) = 2
        QUALIFY row_number() OVER (PARTITION BY record_id, parts[1] ORDER BY place) = 1
    )
    SELECT record_id,
           max(number) FILTER (field = 'categoryid') AS category_id,
           max(number) FILTER (field = 'clickCount') AS click_count,
           max(number) FILTER (field = 'orderCount') AS order_count,
           max(number) FILTER (field = 'payCount') AS pay_count
    FROM packed_records LEFT JOIN winners USING (record_id) GROUP BY record_id"""


def update_packed_field(
    spark: SparkSession,
    data_dir: str,
    name: str = "payCount",
    value: str = "0",
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Update one field in the archived records and write them to a new location, preserving the other fields."""
    updated_records = set_field(
        load_table(spark, data_dir, "packed_records"), name, value, delimiter
    )
    return write_table(updated_records, run_folder(spark, "rewritten_records"))


UPDATE_PACKED_FIELD_SQL = f"""
    WITH split AS (
        SELECT *, {sql.split_list("record", "|")} AS segments,
               list_position(list_transform(segments, lambda s: split_part(s, '=', 1)), 'payCount') AS place,
               list_transform(segments, lambda s, i: if(i = place, 'payCount=0', s)) AS rewritten
        FROM packed_records
    )
    SELECT record_id, run_date,
           CASE WHEN record IS NOT NULL THEN coalesce(array_to_string(rewritten, '|'), '') END AS new_record,
           place IS NOT NULL AS field_found
    FROM split"""


def packed_records_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the archived category reports into an all-time ranking in the same packed format."""
    records = load_table(spark, data_dir, "packed_records")
    return rank_archive(records, run_folder(spark, "incomplete_records"))


PACKED_RECORDS_RANKING_SQL = f"""
    WITH totals AS (
        SELECT category_id, count(*) AS record_count, sum(click_count)::BIGINT AS click_count,
               sum(order_count)::BIGINT AS order_count, sum(pay_count)::BIGINT AS pay_count
        FROM ({EXTRACT_PACKED_FIELDS_SQL}) WHERE COLUMNS(*) IS NOT NULL GROUP BY category_id
    )
    SELECT row_number() OVER (ORDER BY {sql.POPULARITY_ORDER}, category_id) AS category_rank, *,
           {sql.PACKED_RECORD} AS record
    FROM totals"""
