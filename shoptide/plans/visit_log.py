"""Queries that inspect, filter, clean and load the visit log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptide.functions.times import parse_time
from shoptide.jobs.category_report import preview_table
from shoptide.jobs.visit_load import load_visits
from shoptide.operators import cleaning
from shoptide.operators.touches import explode_actions
from shoptide.operators.visits import filter_clicks, filter_date_range
from shoptide.plans import sql_terms as sql
from shoptide.plans.periods import FIRST_REPORT_DATE, LAST_REPORT_DATE
from shoptide.sources.schemas import VISITS
from shoptide.sources.tables import (
    load_with_inferred_schema,
    load_table,
    open_table,
    register_table,
)
from shoptide.workspace import run_folder, unique_name


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full visit log through the catalog, after validating its schema."""
    return open_table(spark, register_table(spark, data_dir, "user_visits"), VISITS)


TABLE_SCAN_SQL = f"SELECT * REPLACE ({sql.ARRIVAL} AS received_at) FROM user_visits"


def preview_visits(
    spark: SparkSession, data_dir: str, row_count: int = 20
) -> DataFrame:
    """Show a few rows of the visit log to confirm that it is readable and has the expected schema."""
    return preview_table(
        spark, register_table(spark, data_dir, "user_visits"), row_count
    )


def actions_in_date_range(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_REPORT_DATE,
    last_date: str = LAST_REPORT_DATE,
) -> DataFrame:
    """Filter actions to an inclusive ``visit_date`` range."""
    return filter_date_range(
        load_table(spark, data_dir, "user_visits"), first_date, last_date
    )


ACTIONS_IN_DATE_RANGE_SQL = f"{TABLE_SCAN_SQL} WHERE {sql.IN_REPORT_RANGE}"


def session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the session, user, time and category columns of each action."""
    columns = (
        "session_id",
        "user_id",
        "action_time",
        "click_category_id",
        *cleaning.CATEGORY_LISTS,
    )
    return load_table(spark, data_dir, "user_visits").select(*columns)


SESSION_ACTIONS_SQL = """
    SELECT session_id, user_id, action_time, click_category_id, order_category_ids, pay_category_ids
    FROM user_visits"""


def click_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the visit log to category clicks."""
    clicks = filter_clicks(load_table(spark, data_dir, "user_visits"))
    return clicks.select("session_id", "user_id", "action_time", "category_id")


CLICK_ACTIONS_SQL = """
    SELECT session_id, user_id, action_time, click_category_id AS category_id
    FROM user_visits WHERE click_category_id <> 0"""


def explode_id_list(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Give one row per clicked, ordered or paid category, exposing the list pieces that are no ids."""
    visits = load_table(spark, data_dir, "user_visits")
    return explode_actions(visits, "visit_date", "user_id", "session_id", strict=strict)


EXPLODE_ID_LIST_SQL = f"""
    WITH lists AS (
        SELECT *, 'click' AS kind, [click_category_id::VARCHAR] AS list FROM user_visits
        WHERE click_category_id <> 0
        UNION ALL SELECT *, 'order', {sql.split_list("order_category_ids", ",")} FROM user_visits
        UNION ALL SELECT *, 'pay', {sql.split_list("pay_category_ids", ",")} FROM user_visits
    ), split AS (
        SELECT *, unnest(list) AS piece, generate_subscripts(list, 1)::INTEGER AS list_position FROM lists
    )
    SELECT visit_date, user_id, session_id, kind, list_position, {sql.parse_integer("piece")} AS category_id,
           CASE WHEN category_id IS NULL THEN piece END AS bad_piece
    FROM split"""


def blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and populated values in every string column of the visit log and the user table."""
    visits_profile, users_profile = (
        cleaning.profile_missing_values(load_table(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in ("user_visits", "user_info")
    )
    return visits_profile.union(users_profile)


BLANK_PROFILE_SQL = """
    WITH cells AS (
        SELECT 'user_visits' AS table_name, column_name, cell FROM user_visits UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (visit_date, session_id, action_time, search_keyword, order_category_ids,
                                     order_product_ids, pay_category_ids, pay_product_ids))
        UNION ALL SELECT 'user_info', column_name, cell FROM user_info UNPIVOT INCLUDE NULLS (
            cell FOR column_name IN (username, display_name, profession, city, sex))
    )
    SELECT table_name, column_name, count(*) AS row_count,
           count(*) FILTER (coalesce(cell, '') = '') AS empty_count,
           count(*) FILTER (cell = 'null') AS null_text_count,
           count(*) FILTER (cell NOT IN ('', 'null')) AS populated_count
    FROM cells GROUP BY ALL"""


def trim_list_commas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip one leading and one trailing comma from the category lists."""
    trimmed = cleaning.trim_list_columns(
        load_table(spark, data_dir, "user_visits"), *cleaning.CATEGORY_LISTS
    )
    return trimmed.select("session_id", "action_time", *cleaning.CATEGORY_LISTS)


TRIM_LIST_COMMAS_SQL = """
    SELECT session_id, action_time,
           regexp_replace(regexp_replace(order_category_ids, '^,', ''), ',$', '') AS order_category_ids,
           regexp_replace(regexp_replace(pay_category_ids, '^,', ''), ',$', '') AS pay_category_ids
    FROM user_visits"""


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse ``action_time`` strings to timestamps, returning null for invalid values."""
    action_ts = parse_time(col("action_time")).alias("action_ts")
    return load_table(spark, data_dir, "user_visits").select(
        "session_id", "action_time", action_ts
    )


PARSE_TIMESTAMPS_SQL = (
    f"SELECT session_id, action_time, {sql.ACTION_TS} AS action_ts FROM user_visits"
)


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format event timestamps as the date and time strings used in the visit log."""
    events = cleaning.with_formatted_time(
        load_with_inferred_schema(spark, data_dir, "events"), "ts"
    )
    return events.select("event_id", "user_id", "visit_date", "action_time")


FORMAT_TIMESTAMPS_SQL = f"""
    SELECT event_id, user_id, strftime(ts, '%Y-%m-%d') AS visit_date, {sql.format_time("ts")} AS action_time
    FROM events"""


def time_order(
    spark: SparkSession, data_dir: str, cut_off: Column | str = "2017-10-15 09:00:00"
) -> DataFrame:
    """Flag each action as strictly before or strictly after a cutoff time."""
    flagged = cleaning.compare_times(
        load_table(spark, data_dir, "user_visits"), "action_time", cut_off
    )
    return flagged.select("session_id", "action_time", "is_before", "is_after")


TIME_ORDER_SQL = f"""
    SELECT session_id, action_time,
           action_ts < TIMESTAMP '2017-10-15 09:00:00' AS is_before,
           action_ts > TIMESTAMP '2017-10-15 09:00:00' AS is_after
    FROM ({PARSE_TIMESTAMPS_SQL})"""


def elapsed_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each action's signed ingestion lag in seconds, to detect late data and clock skew."""
    timestamps = load_table(spark, data_dir, "user_visits").select(
        "session_id", "action_time", "received_at"
    )
    return cleaning.with_elapsed_seconds(timestamps, "action_time", "received_at")


ELAPSED_SECONDS_SQL = f"""
    SELECT session_id, action_time, received_at,
           date_diff('second', {sql.ACTION_TS}, received_at) AS elapsed_seconds
    FROM ({TABLE_SCAN_SQL})"""


def hourly_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count actions, sessions and users per hourly bucket."""
    return cleaning.traffic_by_hour(load_table(spark, data_dir, "user_visits"))


HOURLY_BUCKETS_SQL = f"""
    SELECT CASE WHEN len(parts) < 2 OR regexp_full_match(parts[2], ':+') THEN ''
                ELSE parts[1] || '_' || split_part(parts[2], ':', 1) END AS date_hour,
           count(*) AS action_count, count(DISTINCT {sql.SESSION}) AS session_count,
           count(DISTINCT user_id) AS user_count
    FROM (SELECT *, {sql.split_list("action_time", " ")} AS parts FROM user_visits) GROUP BY 1"""


def visit_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw log into clean and quarantine tables, and count the rows by arrival date and status."""
    raw_visits = load_with_inferred_schema(spark, data_dir, "user_visits")
    run_dir = run_folder(spark, "visit_load")
    return load_visits(
        raw_visits,
        unique_name("clean_visits"),
        unique_name("quarantined_visits"),
        run_dir,
    )


VISIT_TABLE_LOAD_SQL = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (
            PARTITION BY visit_date, user_id, session_id, page_id, action_time, search_keyword,
                         click_category_id, click_product_id, order_category_ids, order_product_ids,
                         pay_category_ids, pay_product_ids
            ORDER BY received_at) AS copy_no
        FROM user_visits
    )
    SELECT {sql.ARRIVAL}::DATE AS arrival_date,
           CASE WHEN (visit_date IN (SELECT visit_date FROM {sql.VALID_DATE_VISITS})) IS NOT TRUE THEN 'bad_date'
                WHEN {sql.ACTION_TS} IS NULL THEN 'bad_time'
                WHEN {sql.SESSION} IS NULL THEN 'no_session'
                WHEN user_id IS NULL THEN 'no_user'
                WHEN len({sql.split_list("order_category_ids", ",")}) > len({sql.parse_list_ids("order_category_ids")})
                  OR len({sql.split_list("pay_category_ids", ",")}) > len({sql.parse_list_ids("pay_category_ids")})
                THEN 'bad_list'
                WHEN copy_no = 1 THEN 'loaded' ELSE 'repeat' END AS status,
           count(*) AS row_count
    FROM numbered GROUP BY 1, 2"""
