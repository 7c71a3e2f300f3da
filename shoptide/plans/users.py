"""User queries: age cohorts, activity, retention and linked accounts."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators.accounts import link_accounts
from shoptide.operators.cohorts import (
    AgeRange,
    actions_of_cohort,
    audit_cohort_join,
    filter_cohort,
)
from shoptide.operators.users import activity_profiles, retention
from shoptide.operators.visits import filter_date_range
from shoptide.plans import sql_terms as sql
from shoptide.plans.periods import FIRST_REPORT_DATE, LAST_REPORT_DATE
from shoptide.sinks.tables import write_table
from shoptide.sources.tables import load_table
from shoptide.workspace import run_folder


def users_in_age_range(
    spark: SparkSession, data_dir: str, ages: AgeRange = AgeRange()
) -> DataFrame:
    """Filter users to an inclusive age range."""
    return filter_cohort(load_table(spark, data_dir, "user_info"), ages)


USERS_IN_AGE_RANGE_SQL = f"SELECT * FROM user_info WHERE {sql.IN_COHORT}"


def cohort_actions(
    spark: SparkSession,
    data_dir: str,
    first_date: str = FIRST_REPORT_DATE,
    last_date: str = LAST_REPORT_DATE,
    ages: AgeRange = AgeRange(),
) -> DataFrame:
    """Extract the actions of an age cohort in a date range into a table for further analysis."""
    visits = filter_date_range(
        load_table(spark, data_dir, "user_visits"), first_date, last_date
    )
    actions = actions_of_cohort(visits, load_table(spark, data_dir, "user_info"), ages)
    return write_table(actions, run_folder(spark, "cohort_actions"))


COHORT_ACTIONS_SQL = (
    f"SELECT * REPLACE ({sql.ARRIVAL} AS received_at) FROM {sql.REPORT_VISITS}"
)


def cohort_join_audit(
    spark: SparkSession, data_dir: str, ages: AgeRange = AgeRange()
) -> DataFrame:
    """Count the actions that the cohort join keeps, drops or duplicates, by reason."""
    visits = load_table(spark, data_dir, "user_visits")
    users = load_table(spark, data_dir, "user_info")
    return audit_cohort_join(visits, users, ages)


COHORT_JOIN_AUDIT_SQL = f"""
    WITH matched AS (
        SELECT user_id,
               (SELECT count(*) FROM user_info u WHERE u.user_id = v.user_id) AS listed,
               (SELECT count(age) FROM user_info u WHERE u.user_id = v.user_id) AS aged,
               (SELECT count(*) FROM user_info u WHERE u.user_id = v.user_id AND {sql.IN_COHORT}) AS joined
        FROM user_visits v
    )
    SELECT CASE WHEN user_id IS NULL THEN 'no_user_id' WHEN listed = 0 THEN 'unknown_user'
                WHEN aged = 0 THEN 'no_age' WHEN joined = 0 THEN 'outside_cohort'
                WHEN joined = 1 THEN 'kept' ELSE 'multiplied' END AS outcome,
           count(*) AS action_count, count(DISTINCT user_id) AS user_count, sum(joined)::BIGINT AS joined_count
    FROM matched GROUP BY 1"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one activity row per user, including inactive and unregistered users."""
    visits = load_table(spark, data_dir, "user_visits")
    users = load_table(spark, data_dir, "user_info")
    return activity_profiles(visits, users)


USER_ACTIVITY_PROFILE_SQL = f"""
    WITH presence AS (
        SELECT user_id, count(*) AS actions, count(DISTINCT {sql.SESSION}) AS sessions
        FROM user_visits GROUP BY user_id
    ), interest AS (
        SELECT user_id, sum(click_count) AS clicked, sum(order_count) AS ordered, sum(pay_count) AS paid,
               first(category_id ORDER BY {sql.POPULARITY_ORDER}, category_id) AS top_category_id
        FROM {sql.category_counts("user_visits", "user_id")} GROUP BY user_id
    )
    SELECT user_id, coalesce(user_id IN (SELECT user_id FROM user_info), false) AS registered,
           coalesce(actions, 0) AS action_count, coalesce(sessions, 0) AS session_count,
           coalesce(clicked, 0)::BIGINT AS click_count, coalesce(ordered, 0)::BIGINT AS order_count,
           coalesce(paid, 0)::BIGINT AS pay_count, top_category_id
    FROM (SELECT user_id FROM user_visits UNION SELECT user_id FROM user_info)
    LEFT JOIN presence USING (user_id) LEFT JOIN interest USING (user_id)
    WHERE user_id IS NOT NULL"""


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention rates for user cohorts defined by first-seen date."""
    return retention(load_table(spark, data_dir, "user_visits"))


USER_RETENTION_SQL = f"""
    WITH firsts AS (
        SELECT user_id, min(log_date) AS first_date, count(*) OVER (PARTITION BY min(log_date)) AS cohort_users
        FROM {sql.VALID_DATE_VISITS} WHERE user_id IS NOT NULL GROUP BY user_id
    )
    SELECT first_date, (log_date - first_date)::INTEGER AS day_offset, count(DISTINCT user_id) AS active_users,
           cohort_users, active_users / cohort_users AS retention
    FROM {sql.VALID_DATE_VISITS} JOIN firsts USING (user_id) GROUP BY first_date, day_offset, cohort_users"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of accounts linked by shared sessions."""
    return link_accounts(load_table(spark, data_dir, "user_visits"))


LINKED_ACCOUNTS_SQL = f"""
    WITH RECURSIVE logins AS (
        SELECT DISTINCT {sql.SESSION} AS session_id, user_id FROM user_visits WHERE user_id IS NOT NULL
    ), links AS (
        SELECT DISTINCT a.user_id AS one, b.user_id AS other FROM logins a JOIN logins b USING (session_id)
    ), reached AS (
        SELECT DISTINCT user_id AS origin, user_id FROM logins
        UNION SELECT origin, other FROM reached JOIN links ON one = user_id WHERE other > origin
    )
    SELECT user_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
    FROM reached GROUP BY user_id"""
