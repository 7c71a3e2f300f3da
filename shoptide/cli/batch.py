"""Subcommands for the batch jobs."""

from argparse import Namespace

from pyspark.sql import SparkSession

from shoptide.cli.options import (
    AGES_OPTION,
    LENGTH_OPTION,
    OUTPUT_OPTION,
    TOPIC_OPTION,
    USERS_TABLE_OPTION,
    CommandRegistry,
    iso_date,
    optional_option,
    required_option,
    flag_option,
    utc_time,
)
from shoptide.functions.packed import DELIMITER, PADDED_DELIMITER_PATTERN
from shoptide.functions.times import instant
from shoptide.jobs import (
    category_export,
    category_report,
    guest_stitching,
    order_load,
    visit_load,
)
from shoptide.jobs.daily_counts import DailyCounts
from shoptide.operators import orders, records
from shoptide.operators.cohorts import AgeRange, actions_of_cohort
from shoptide.operators.visits import filter_received_between, filter_date_range
from shoptide.plans.catalog import discover_reports
from shoptide.sinks import live_table
from shoptide.sinks.console import print_rows
from shoptide.sinks.tables import write_table
from shoptide.sources.schemas import MESSAGES, ORDERS, PACKED_RECORDS, USERS, VISITS
from shoptide.sources.tables import open_table

commands = CommandRegistry()

VISITS_TABLE_OPTION = optional_option(
    "--visits", "catalog table of the visit log", "user_visits"
)
RECORDS_TABLE_OPTION = optional_option(
    "--records", "catalog table of the packed records", "packed_records"
)
FIRST_DATE_OPTION = required_option(
    "--first-date", "first date to cover, yyyy-MM-dd", type=iso_date
)
LAST_DATE_OPTION = required_option(
    "--last-date", "last date to cover, yyyy-MM-dd", type=iso_date
)


@commands.declare(
    (
        "name",
        {
            "choices": list(discover_reports()),
            "metavar": "NAME",
            "help": "a name that 'shoptide reports' lists",
        },
    ),
    required_option("--data", "folder that holds the tables as <name>.parquet"),
    optional_option(
        "--output", "new folder for the result; without it the first rows are printed"
    ),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report on a directory of tables."""
    result_df = discover_reports()[args.name](spark, args.data)
    if args.output:
        write_table(result_df, args.output)
    else:
        print_rows(result_df, args.name, 20)


@commands.declare(
    VISITS_TABLE_OPTION,
    optional_option("--rows", "number of rows to print", 20, type=int),
)
def preview(spark: SparkSession, args: Namespace) -> None:
    """Validate the visit log's schema and print sample rows."""
    category_report.preview_table(spark, args.visits, args.rows)


@commands.declare(
    VISITS_TABLE_OPTION,
    USERS_TABLE_OPTION,
    FIRST_DATE_OPTION,
    LAST_DATE_OPTION,
    AGES_OPTION,
    LENGTH_OPTION,
    flag_option("--strict", "fail on a list piece that is no id"),
)
def top_categories(spark: SparkSession, args: Namespace) -> None:
    """Print the top categories for an age cohort in a date range."""
    date_range = (args.first_date, args.last_date)
    age_range = AgeRange(*args.ages)
    category_report.report_top_categories(
        spark, args.visits, args.users, *date_range, age_range, args.length, args.strict
    )


@commands.declare(
    VISITS_TABLE_OPTION,
    USERS_TABLE_OPTION,
    FIRST_DATE_OPTION,
    LAST_DATE_OPTION,
    AGES_OPTION,
    OUTPUT_OPTION,
)
def cohort_actions(spark: SparkSession, args: Namespace) -> None:
    """Extract the actions of an age cohort in a date range."""
    visits = filter_date_range(
        open_table(spark, args.visits, VISITS), args.first_date, args.last_date
    )
    users = open_table(spark, args.users, USERS)
    write_table(actions_of_cohort(visits, users, AgeRange(*args.ages)), args.output)


@commands.declare(
    required_option("--raw", "Parquet folder of the whole raw log"),
    required_option("--table", "catalog table for the clean visits"),
    required_option("--quarantine", "catalog table for the other rows"),
    optional_option("--folder", "where to create the tables, if not in the warehouse"),
)
def load_visits(spark: SparkSession, args: Namespace) -> None:
    """Validate the raw visit log and split it into clean and quarantine tables."""
    counts = visit_load.load_visits(
        spark.read.parquet(args.raw), args.table, args.quarantine, args.folder
    )
    print_rows(counts.groupBy("status").sum("row_count"), "Rows written")


@commands.declare(
    optional_option(
        "--messages", "catalog table of the retained order messages", "order_messages"
    ),
    OUTPUT_OPTION,
    required_option("--quarantine", "folder for the messages that are no orders"),
    flag_option("--strict", "fail on a message that is no order"),
)
def load_orders(spark: SparkSession, args: Namespace) -> None:
    """Decode retained order messages into a typed table and quarantine invalid messages."""
    order_load.load_orders(
        open_table(spark, args.messages, MESSAGES),
        args.output,
        args.quarantine,
        args.strict,
    )


@commands.declare(
    VISITS_TABLE_OPTION,
    OUTPUT_OPTION,
    required_option(
        "--load-no",
        "number of this load; one that was applied before is skipped",
        type=int,
    ),
    required_option(
        "--since",
        "first arrival time of the load, yyyy-MM-dd HH:mm:ss in UTC",
        type=utc_time,
    ),
    required_option("--until", "first arrival time after the load", type=utc_time),
)
def merge_daily_counts(spark: SparkSession, args: Namespace) -> None:
    """Merge an incremental load of visits into the daily category counts."""
    visits = open_table(spark, args.visits, VISITS)
    new_visits = filter_received_between(
        visits, instant(args.since), instant(args.until)
    )
    DailyCounts(spark, args.output).merge(new_visits, args.load_no)


@commands.declare(
    VISITS_TABLE_OPTION,
    OUTPUT_OPTION,
    optional_option("--run-date", "yyyy-MM-dd; today if left out", type=iso_date),
)
def export_counts(spark: SparkSession, args: Namespace) -> None:
    """Export all category counts as packed records, partitioned by run date."""
    category_export.export_counts(
        open_table(spark, args.visits, VISITS), args.output, args.run_date
    )


@commands.declare(
    RECORDS_TABLE_OPTION,
    required_option("--field", "name of the field to set"),
    required_option("--value", "its new value"),
    optional_option("--delimiter", "text between fields", DELIMITER),
    OUTPUT_OPTION,
)
def set_field(spark: SparkSession, args: Namespace) -> None:
    """Update one field across an archive of packed records."""
    archive = open_table(spark, args.records, PACKED_RECORDS)
    write_table(
        records.set_field(archive, args.field, args.value, args.delimiter), args.output
    )


@commands.declare(
    RECORDS_TABLE_OPTION,
    optional_option(
        "--delimiter", "regular expression between fields", PADDED_DELIMITER_PATTERN
    ),
    OUTPUT_OPTION,
)
def list_fields(spark: SparkSession, args: Namespace) -> None:
    """Count the fields in an archive of packed records."""
    archive = open_table(spark, args.records, PACKED_RECORDS)
    write_table(records.field_inventory(archive, args.delimiter), args.output)


@commands.declare(VISITS_TABLE_OPTION, OUTPUT_OPTION)
def stitch_guests(spark: SparkSession, args: Namespace) -> None:
    """Write the visit log with guest visits attributed to their session's user."""
    guest_stitching.write_stitched_log(
        open_table(spark, args.visits, VISITS), args.output
    )


@commands.declare(
    required_option("--table", "folder of a table that a stream updates in place")
)
def superseded_parts(spark: SparkSession, args: Namespace) -> None:
    """List the parts of a live table that can be deleted, one path per line."""
    for path in live_table.list_superseded_parts(spark, args.table):
        print(path)


@commands.declare(
    optional_option("--orders", "catalog table of the orders", "order_events"),
    TOPIC_OPTION,
)
def publish_orders(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of orders to a topic as keyed JSON messages."""
    args.topic.publish(orders.encode(open_table(spark, args.orders, ORDERS)))
