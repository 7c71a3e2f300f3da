"""Session analytics and search attribution queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.jobs.guest_stitching import write_stitched_log
from shoptide.operators import sessions
from shoptide.operators.cohorts import AgeRange
from shoptide.operators.search import attribute_clicks
from shoptide.plans import sql_terms as sql
from shoptide.sinks.tables import write_table
from shoptide.sources.tables import load_table
from shoptide.workspace import run_folder


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the visit log to one row per session, with its length, clicked categories and conversion flags."""
    return sessions.summarize_sessions(load_table(spark, data_dir, "user_visits"))


SESSION_SUMMARY_SQL = f"""
    SELECT session_id, first(user_id ORDER BY ts, user_id) FILTER (user_id IS NOT NULL) AS user_id,
           min(action_time) AS start_time, max(action_time) AS end_time,
           date_diff('second', min(ts), max(ts)) AS visit_seconds, count(*) AS step_count,
           coalesce(array_to_string(list_sort(list_distinct(list(nullif(click_category_id, 0)))), ','), '')
               AS click_category_ids,
           bool_or(len({sql.parse_list_ids("order_category_ids")}) > 0) AS has_order,
           bool_or(len({sql.parse_list_ids("pay_category_ids")}) > 0) AS has_payment
    FROM {sql.SESSION_VISITS} GROUP BY session_id"""


def session_length_distribution(
    spark: SparkSession, data_dir: str, ages: AgeRange = AgeRange()
) -> DataFrame:
    """Compute histograms of session duration and step count for the age cohort."""
    visits = load_table(spark, data_dir, "user_visits")
    users = load_table(spark, data_dir, "user_info")
    return sessions.length_distribution(visits, users, ages)


SESSION_LENGTH_DISTRIBUTION_SQL = f"""
    WITH lengths AS (
        SELECT date_diff('second', min(ts), max(ts)) AS duration, count(*) AS steps
        FROM {sql.SESSION_VISITS} GROUP BY session_id
        HAVING bool_or(user_id IN (SELECT user_id FROM user_info WHERE {sql.IN_COHORT}))
    ), measured AS (
        SELECT 'seconds' AS measure, duration AS amount FROM lengths UNION ALL SELECT 'steps', steps FROM lengths
    ), bands AS (
        SELECT 'seconds' AS measure, unnest([0, 10, 30, 60, 180, 600, 1800]) AS band_start
        UNION ALL SELECT 'steps', unnest([1, 2, 4, 7, 10, 30, 60])
    ), placed AS (
        SELECT bands.*, amount FROM measured
        ASOF JOIN bands ON measured.measure = bands.measure AND amount >= band_start
    )
    SELECT measure, band_start, count(amount) AS session_count,
           count(amount) / (SELECT nullif(count(*), 0) FROM lengths) AS session_share
    FROM bands LEFT JOIN placed USING (measure, band_start) GROUP BY measure, band_start"""


def session_sample_by_hour(
    spark: SparkSession, data_dir: str, share: float = 0.01, seed: int = 0
) -> DataFrame:
    """Take a deterministic sample of sessions, stratified by hour, and extract all their actions."""
    visits = load_table(spark, data_dir, "user_visits")
    run_dir = run_folder(spark, "session_sample")
    sampled_sessions = write_table(
        sessions.sample_by_hour(visits, share, seed), f"{run_dir}/sessions"
    )
    write_table(
        sessions.filter_by_sessions(visits, sampled_sessions), f"{run_dir}/actions"
    )
    return sampled_sessions


def sessionize_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's actions on inactivity gaps of over 30 minutes, without relying on session IDs."""
    return sessions.sessionize_visits(load_table(spark, data_dir, "user_visits"))


SESSIONIZE_BY_GAP_SQL = f"""
    WITH paused AS (
        SELECT *, date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) AS pause
        FROM {sql.VALID_TIME_VISITS} WHERE user_id IS NOT NULL
    ), numbered AS (
        SELECT *, 1 + count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no
        FROM paused
    )
    SELECT user_id, visit_no, min(action_time) AS start_time, max(action_time) AS end_time,
           count(*) AS action_count, count(DISTINCT {sql.SESSION}) AS logged_sessions
    FROM numbered GROUP BY ALL"""


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent sessions per minute for capacity planning."""
    return sessions.concurrency_by_minute(load_table(spark, data_dir, "user_visits"))


CONCURRENT_SESSIONS_SQL = f"""
    WITH stays AS (
        SELECT second, least(second + 1800, lead(second) OVER (PARTITION BY session_id ORDER BY second)) AS stop
        FROM (SELECT DISTINCT session_id, epoch(ts)::BIGINT AS second FROM {sql.SESSION_VISITS})
    ), loads AS (
        SELECT moment, count(*) AS sessions FROM (SELECT unnest(range(second, stop)) AS moment FROM stays) GROUP BY ALL
    )
    SELECT date_trunc('minute', make_timestamp(moment * 1000000)) AS minute_start,
           max(sessions) AS peak_sessions, sum(sessions)::BIGINT AS session_seconds
    FROM loads GROUP BY ALL"""


def stitch_guest_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing user IDs from other actions in the same session, and write the stitched log."""
    stitched = write_stitched_log(
        load_table(spark, data_dir, "user_visits"), run_folder(spark, "stitched_visits")
    )
    columns = (
        "session_id",
        "action_time",
        "logged_user_id AS user_id",
        "user_id AS resolved_user_id",
        "resolution",
    )
    return stitched.selectExpr(*columns)


STITCH_GUEST_ACTIONS_SQL = f"""
    WITH logins AS (
        SELECT session_id, ts, min(user_id) AS known FROM {sql.SESSION_VISITS} WHERE user_id IS NOT NULL GROUP BY ALL
    ), answers AS (
        SELECT m.session_id, m.action_time, e.known AS earlier, l.known AS later
        FROM (SELECT DISTINCT session_id, action_time, ts FROM {sql.SESSION_VISITS}) m
        ASOF LEFT JOIN logins e ON m.session_id = e.session_id AND m.ts >= e.ts
        ASOF LEFT JOIN logins l ON m.session_id = l.session_id AND m.ts < l.ts
    )
    SELECT session_id, action_time, user_id, coalesce(user_id, earlier, later) AS resolved_user_id,
           CASE WHEN user_id IS NOT NULL THEN 'logged' WHEN earlier IS NOT NULL THEN 'earlier'
                WHEN later IS NOT NULL THEN 'later' ELSE 'guest' END AS resolution
    FROM user_visits LEFT JOIN answers USING (session_id, action_time)"""


def search_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each click to the preceding search, and report searches, clicks and top category per keyword."""
    return attribute_clicks(load_table(spark, data_dir, "user_visits"))


SEARCH_ATTRIBUTION_SQL = f"""
    WITH searches AS (
        SELECT session_id, ts, {sql.KEYWORD} AS keyword FROM {sql.SESSION_VISITS} WHERE keyword IS NOT NULL
    ), credits AS (
        SELECT keyword, click_category_id, count(*) AS clicks
        FROM (FROM {sql.SESSION_VISITS} WHERE click_category_id <> 0) c
        ASOF JOIN (SELECT session_id, ts, min(keyword) AS keyword FROM searches GROUP BY ALL) s
        ON c.session_id = s.session_id AND c.ts > s.ts
        GROUP BY ALL
    )
    SELECT keyword, search_count, coalesce(sum(clicks), 0)::BIGINT AS click_count,
           first(click_category_id ORDER BY clicks DESC, click_category_id) AS top_category_id
    FROM (SELECT keyword, count(*) AS search_count FROM searches GROUP BY ALL) LEFT JOIN credits USING (keyword)
    GROUP BY keyword, search_count"""
