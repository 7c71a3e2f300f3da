"""Streaming visit jobs, run by replaying the historical visit log."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.plans import sql_terms as sql
from shoptide.sources.tables import load_table
from shoptide.streaming import categories, sessions, users
from shoptide.streaming.replay import replay
from shoptide.workspace import run_folder

_TOUCH_COLUMNS = ("click_category_id", "order_category_ids", "pay_category_ids")
_SESSION_EVENTS = f"""(
    SELECT DISTINCT session_id, category_id, kind, ts, action_time FROM {sql.interactions(sql.ON_TIME_SESSION_VISITS)}
)"""


def stream_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the age cohort's top 10 categories from the visit stream."""
    run_dir = run_folder(spark, "leading_categories")
    table = categories.top_categories_table(spark, f"{run_dir}/leaders")
    visits = _load_visits(spark, data_dir, "user_id", *_TOUCH_COLUMNS)
    replay(
        visits,
        run_dir,
        categories.start_leading_categories,
        table,
        load_table(spark, data_dir, "user_info"),
    )
    return table.read()


STREAM_TOP_CATEGORIES_SQL = (
    f"SELECT * FROM {sql.top_ten(sql.category_counts(sql.COHORT_VISITS))}"
)


def stream_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count clicks, orders and payments per category and hour, quarantining late visits and bad timestamps."""
    run_dir = run_folder(spark, "hourly_category_counts")
    table = categories.hourly_counts_table(spark, f"{run_dir}/counts")
    visits = load_table(spark, data_dir, "user_visits")
    replay(
        visits, run_dir, categories.start_hourly_counts, table, f"{run_dir}/mistimed"
    )
    return table.read()


STREAM_HOURLY_CATEGORY_COUNTS_SQL = f"""
    SELECT {sql.format_hour("ts")} AS date_hour, category_id, {sql.COUNT_AGGREGATES}
    FROM {sql.interactions(sql.ON_TIME_VISITS)} GROUP BY ALL"""


def stream_session_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close sessions after 30 minutes of inactivity, handling out-of-order events."""
    run_dir = run_folder(spark, "closed_sessions")
    visits = _load_visits(
        spark, data_dir, "session_id", "action_time", "click_category_id"
    )
    replay(visits, run_dir, sessions.start_closing_sessions, f"{run_dir}/stretches")
    return sessions.read_closed_sessions(spark, f"{run_dir}/stretches")


STREAM_SESSION_CLOSE_SQL = f"""
    WITH paused AS (
        SELECT session_id, ts, date_diff('second', lag(ts) OVER (PARTITION BY session_id ORDER BY ts), ts) AS pause
        FROM {sql.ON_TIME_SESSION_VISITS} GROUP BY session_id, ts
    ), numbered AS (
        SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY session_id ORDER BY ts) AS stretch
        FROM paused
    )
    SELECT session_id, min(action_time) AS start_time, max(action_time) AS end_time,
           count(*) AS action_count, count(*) FILTER (click_category_id <> 0) AS click_count
    FROM {sql.ON_TIME_SESSION_VISITS} JOIN numbered USING (session_id, ts) GROUP BY session_id, stretch"""


def stream_click_to_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clicks to orders for the same session and category placed within the next 30 minutes."""
    run_dir = run_folder(spark, "conversions")
    table = sessions.conversions_table(spark, f"{run_dir}/pairs")
    visits = _load_visits(spark, data_dir, "session_id", "action_time", *_TOUCH_COLUMNS)
    replay(visits, run_dir, sessions.start_conversions, table)
    return table.read()


STREAM_CLICK_TO_ORDER_SQL = f"""
    WITH session_events AS {_SESSION_EVENTS}
    SELECT session_id, category_id, c.action_time AS click_time, o.action_time AS order_time,
           date_diff('second', c.ts, o.ts) AS wait_seconds
    FROM session_events c JOIN session_events o USING (session_id, category_id)
    WHERE c.kind = 'click' AND o.kind = 'order' AND wait_seconds BETWEEN 0 AND 1800"""


def stream_unpaid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each ordered category with no payment in the same session within 30 minutes."""
    run_dir = run_folder(spark, "unpaid_orders")
    visits = _load_visits(spark, data_dir, "session_id", "action_time", *_TOUCH_COLUMNS)
    replay(visits, run_dir, sessions.start_unpaid_alerts, f"{run_dir}/alerts")
    return sessions.read_unpaid_alerts(spark, f"{run_dir}/alerts")


STREAM_UNPAID_ORDERS_SQL = f"""
    WITH session_events AS {_SESSION_EVENTS}
    SELECT session_id, category_id, action_time AS order_time,
           {sql.format_time("ts + INTERVAL 30 MINUTE")} AS due_time
    FROM session_events o
    WHERE kind = 'order' AND NOT EXISTS (
        FROM session_events p
        WHERE p.kind = 'pay' AND p.session_id = o.session_id AND p.category_id = o.category_id
          AND p.ts BETWEEN o.ts AND o.ts + INTERVAL 30 MINUTE
    )"""


def stream_click_flood_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add users with at least 10 clicks in two minutes to a block list, to exclude them from the rankings."""
    run_dir = run_folder(spark, "click_floods")
    table = users.block_list_table(spark, f"{run_dir}/block_list")
    replay(
        _load_visits(spark, data_dir, "user_id", "click_category_id"),
        run_dir,
        users.start_flood_watch,
        table,
    )
    return table.read()


STREAM_CLICK_FLOOD_USERS_SQL = f"""
    WITH loads AS (
        SELECT user_id, {sql.ARRIVAL} AS arrival, count(*) OVER (
            PARTITION BY user_id ORDER BY epoch_us(received_at) RANGE 120000000 PRECEDING) AS clicks
        FROM user_visits WHERE click_category_id <> 0 AND user_id IS NOT NULL
    )
    SELECT user_id, min(arrival) AS flagged_at, max(clicks) AS peak_clicks
    FROM loads WHERE clicks >= 10 GROUP BY user_id"""


def stream_user_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each user's latest action, handling out-of-order events."""
    run_dir = run_folder(spark, "last_seen")
    table = users.last_seen_table(spark, f"{run_dir}/users")
    visits = _load_visits(
        spark, data_dir, "user_id", "action_time", "session_id", "page_id"
    )
    replay(visits, run_dir, users.start_last_seen, table)
    return table.read().drop("received_at")


STREAM_USER_LAST_SEEN_SQL = f"""
    SELECT user_id, action_time, session_id, page_id FROM {sql.VALID_TIME_VISITS}
    WHERE user_id IS NOT NULL AND ts <= {sql.ARRIVAL} + INTERVAL 10 MINUTE
    QUALIFY 1 = row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC, received_at DESC, session_id DESC NULLS LAST, page_id DESC NULLS LAST)"""


def _load_visits(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_table(spark, data_dir, "user_visits").select("received_at", *columns)
