"""Category and product rankings, overall and by cohort, location and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shoptide.functions.times import instant
from shoptide.jobs.category_report import report_top_categories
from shoptide.jobs.daily_counts import DailyCounts
from shoptide.operators import categories
from shoptide.operators.cohorts import AgeRange, filter_cohort, count_by_user_attributes
from shoptide.operators.touches import count_touches, extract_interactions
from shoptide.operators.visits import (
    filter_received_between,
    filter_clicks,
    filter_date_range,
)
from shoptide.plans import sql_terms as sql
from shoptide.plans.periods import FIRST_REPORT_DATE, LAST_REPORT_DATE
from shoptide.sources.tables import load_table, register_table
from shoptide.workspace import run_folder

# Arrival-time boundaries between consecutive incremental loads.
LOAD_CUTS = ("2017-10-15 15:00:00", "2017-10-18 15:00:00")


def top_categories(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_REPORT_DATE,
    last_date: str = LAST_REPORT_DATE,
) -> DataFrame:
    """Report the top ten categories by clicks, orders and payments for the age cohort in a date range."""
    visits = register_table(spark, data_dir, "user_visits")
    users = register_table(spark, data_dir, "user_info")
    return report_top_categories(spark, visits, users, first_date, last_date)


TOP_CATEGORIES_SQL = f"""
    SELECT *, {sql.PACKED_RECORD} AS record FROM {sql.top_ten(sql.category_counts(sql.REPORT_VISITS))}"""


def category_metrics(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_REPORT_DATE,
    last_date: str = LAST_REPORT_DATE,
) -> DataFrame:
    """Count clicks, orders and payments per category for the age cohort in a date range."""
    visits = filter_date_range(
        load_table(spark, data_dir, "user_visits"), first_date, last_date
    )
    return count_by_user_attributes(
        extract_interactions(visits, "user_id"),
        filter_cohort(load_table(spark, data_dir, "user_info"), AgeRange()),
    )


CATEGORY_METRICS_SQL = f"""
    WITH per_kind AS (SELECT category_id, kind, count(*) AS n FROM {sql.interactions(sql.REPORT_VISITS)} GROUP BY ALL)
    SELECT category_id, coalesce(clicked.n, 0) AS click_count, coalesce(ordered.n, 0) AS order_count,
           coalesce(paid.n, 0) AS pay_count
    FROM (SELECT DISTINCT category_id FROM per_kind)
    LEFT JOIN (FROM per_kind WHERE kind = 'click') clicked USING (category_id)
    LEFT JOIN (FROM per_kind WHERE kind = 'order') ordered USING (category_id)
    LEFT JOIN (FROM per_kind WHERE kind = 'pay') paid USING (category_id)"""


def category_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct categories with at least one click, order or payment."""
    return (
        extract_interactions(load_table(spark, data_dir, "user_visits"))
        .select("category_id")
        .distinct()
    )


CATEGORY_UNIVERSE_SQL = (
    f"SELECT DISTINCT category_id FROM {sql.interactions('user_visits')}"
)


def category_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the clicks on each category."""
    clicks = filter_clicks(load_table(spark, data_dir, "user_visits"))
    return clicks.groupBy("category_id").agg(count("*").alias("click_count"))


CATEGORY_CLICK_COUNTS_SQL = f"""
    SELECT category_id, click_count FROM {sql.category_counts("user_visits")} WHERE click_count > 0"""


def category_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each category occurs in orders."""
    visits = load_table(spark, data_dir, "user_visits")
    return categories.count_list_categories(visits, "order_category_ids", "order_count")


CATEGORY_ORDER_COUNTS_SQL = f"""
    SELECT category_id, order_count FROM {sql.category_counts("user_visits")} WHERE order_count > 0"""


def category_pay_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each category occurs in payments."""
    visits = load_table(spark, data_dir, "user_visits")
    return categories.count_list_categories(visits, "pay_category_ids", "pay_count")


CATEGORY_PAY_COUNTS_SQL = f"""
    SELECT category_id, pay_count FROM {sql.category_counts("user_visits")} WHERE pay_count > 0"""


def rank_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all categories in the full visit log by clicks, then orders, then payments."""
    return categories.with_category_rank(
        count_touches(load_table(spark, data_dir, "user_visits"))
    )


RANK_CATEGORIES_SQL = f"""
    SELECT row_number() OVER (ORDER BY {sql.POPULARITY_ORDER}, category_id) AS category_rank, *
    FROM {sql.category_counts("user_visits")}"""


def top_categories_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories for users below, within and above the cohort's age range."""
    visits = load_table(spark, data_dir, "user_visits")
    users = load_table(spark, data_dir, "user_info")
    return categories.leading_by_age_band(visits, users, AgeRange())


TOP_CATEGORIES_BY_AGE_BAND_SQL = f"""
    WITH banded AS (
        SELECT *, CASE WHEN age < 20 THEN 'under_20' WHEN age <= 40 THEN '20_to_40'
                       WHEN age > 40 THEN 'over_40' ELSE 'unknown' END AS age_band
        FROM user_visits JOIN user_info USING (user_id)
    )
    SELECT * FROM {sql.top_ten(sql.category_counts("banded", "age_band"), "age_band")}"""


def rolling_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the rolling four-day top ten for every date, with each category's previous-day rank."""
    return categories.rolling_leaders(load_table(spark, data_dir, "user_visits"))


ROLLING_TOP_CATEGORIES_SQL = f"""
    WITH ranged AS (
        SELECT * FROM {sql.VALID_DATE_VISITS} JOIN (SELECT DISTINCT log_date AS end_date FROM {sql.VALID_DATE_VISITS})
        ON log_date BETWEEN end_date - 3 AND end_date
    ), leaders AS {sql.top_ten(sql.category_counts("ranged", "end_date"), "end_date")}
    SELECT today.*, yesterday.category_rank AS previous_rank
    FROM leaders today LEFT JOIN leaders yesterday
    ON yesterday.category_id = today.category_id AND yesterday.end_date = today.end_date - 1"""


def category_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each category's counts by user city and sex, with all subtotals."""
    visits = load_table(spark, data_dir, "user_visits")
    users = load_table(spark, data_dir, "user_info")
    return categories.cube_by_city_and_sex(visits, users)


CATEGORY_CUBE_SQL = f"""
    WITH located AS (
        SELECT user_visits.*, coalesce(nullif(nullif(city, ''), 'null'), 'unknown') AS city,
               coalesce(nullif(nullif(sex, ''), 'null'), 'unknown') AS sex
        FROM user_visits JOIN user_info USING (user_id)
    )
    SELECT category_id, city, sex, {sql.COUNT_AGGREGATES} FROM {sql.interactions("located")}
    GROUP BY category_id, CUBE (city, sex)"""


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top ten products in each city by clicks, orders and payments."""
    visits = load_table(spark, data_dir, "user_visits")
    users = load_table(spark, data_dir, "user_info")
    return categories.leading_products_by_city(visits, users)


TOP_PRODUCTS_BY_CITY_SQL = f"""
    WITH located AS (SELECT * FROM user_visits JOIN user_info USING (user_id) WHERE city NOT IN ('', 'null')),
    counts AS (SELECT city, product_id, {sql.COUNT_AGGREGATES} FROM {sql.interactions("located", "product")} GROUP BY ALL)
    SELECT city,
           row_number() OVER (PARTITION BY city ORDER BY {sql.POPULARITY_ORDER}, product_id)::INTEGER AS product_rank,
           product_id, click_count, order_count, pay_count
    FROM counts QUALIFY product_rank <= 10"""


def top_sessions_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sessions by click count for each of the top ten categories."""
    return categories.top_sessions_by_category(
        load_table(spark, data_dir, "user_visits")
    )


TOP_SESSIONS_PER_CATEGORY_SQL = f"""
    SELECT category_rank, category_id,
           row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, session_id)::INTEGER
               AS session_rank,
           session_id, count(*) AS session_clicks
    FROM {sql.top_ten(sql.category_counts("user_visits"))} JOIN user_visits ON click_category_id = category_id
    WHERE {sql.SESSION} IS NOT NULL AND category_id <> 0
    GROUP BY category_rank, category_id, session_id QUALIFY session_rank <= 10"""


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions per category that convert from click to order to payment, in that sequence."""
    return categories.conversion_funnel(load_table(spark, data_dir, "user_visits"))


CATEGORY_FUNNEL_SQL = f"""
    WITH steps AS (SELECT DISTINCT session_id, category_id, kind, ts FROM {sql.interactions(sql.SESSION_VISITS)})
    SELECT c.category_id, count(DISTINCT c.session_id) AS clicked_sessions,
           count(DISTINCT o.session_id) AS ordered_sessions, count(DISTINCT p.session_id) AS paid_sessions,
           ordered_sessions / clicked_sessions AS order_rate,
           paid_sessions / nullif(ordered_sessions, 0) AS pay_rate
    FROM (FROM steps WHERE kind = 'click') c
    LEFT JOIN (FROM steps WHERE kind = 'order') o
        ON o.session_id = c.session_id AND o.category_id = c.category_id AND o.ts >= c.ts
    LEFT JOIN (FROM steps WHERE kind = 'pay') p
        ON p.session_id = o.session_id AND p.category_id = o.category_id AND p.ts >= o.ts
    GROUP BY c.category_id"""


def daily_category_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge incremental loads into the daily category counts, so late-arriving rows update earlier dates."""
    visits = load_table(spark, data_dir, "user_visits")
    table = DailyCounts(spark, run_folder(spark, "daily_counts"))
    bounds = [None, *map(instant, LOAD_CUTS), None]
    for load_no, (since, until) in enumerate(zip(bounds, bounds[1:]), start=1):
        table.merge(filter_received_between(visits, since, until), load_no)
    return table.read()


DAILY_CATEGORY_MERGE_SQL = f"""
    SELECT log_date AS visit_date, category_id, {sql.COUNT_AGGREGATES},
           max(CASE WHEN {sql.ARRIVAL} < '{LOAD_CUTS[0]}' THEN 1
                    WHEN {sql.ARRIVAL} < '{LOAD_CUTS[1]}' THEN 2 ELSE 3 END) AS last_load
    FROM {sql.interactions(sql.VALID_DATE_VISITS)} GROUP BY log_date, category_id"""
