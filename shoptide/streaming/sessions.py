"""Streaming sessionization, conversions and unpaid-order alerts over out-of-order visit events."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    size,
    unix_seconds,
    when,
    window,
)

from shoptide.functions.text import is_populated
from shoptide.functions.times import SECONDS_PER_MINUTE, format_epoch_second
from shoptide.operators.touches import extract_interactions
from shoptide.operators.visits import clicked_id
from shoptide.session import session_settings
from shoptide.sinks.live_table import LiveTable
from shoptide.sources.tables import read_table
from shoptide.streaming.punctuality import LatenessPolicy
from shoptide.streaming.runtime import (
    StreamJob,
    StreamSettings,
    start_append_stream,
    start_upsert_stream,
    with_closing_watermark,
)

_MERGE_BEFORE_SHUFFLE = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
_SLOT_SECONDS = 10 * SECONDS_PER_MINUTE


def read_closed_sessions(spark: SparkSession, path: str) -> DataFrame:
    """Read the session windows that have closed so far."""
    schema = "session_id string, start_time string, end_time string, action_count bigint, click_count bigint"
    return read_table(spark, path, schema)


def read_unpaid_alerts(spark: SparkSession, path: str) -> DataFrame:
    """Read the unpaid-order alerts that have been raised so far."""
    return read_table(
        spark,
        path,
        "session_id string, category_id bigint, order_time string, due_time string",
    )


def conversions_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of click-to-order conversions."""
    schema = "session_id string, category_id bigint, click_time string, order_time string, wait_seconds bigint"
    return LiveTable(
        spark,
        path,
        schema,
        key=["session_id", "category_id", "click_time", "order_time"],
    )


def start_closing_sessions(
    visits: DataFrame,
    settings: StreamSettings,
    output: str,
    max_pause: int = 30 * SECONDS_PER_MINUTE,
    punctuality: LatenessPolicy = LatenessPolicy(),
) -> StreamJob:
    """Write each session window once, when the watermark confirms an inactivity gap of over ``max_pause`` seconds."""
    actions = _session_actions(visits, punctuality).select(
        "session_id", "action_ts", "second", clicked_id().alias("category_id")
    )
    # Timestamps are whole seconds, so the extra half second keeps a gap of exactly max_pause in the same window.
    session_window = F.session_window("action_ts", f"{max_pause}.5 seconds")
    sessions = (
        with_closing_watermark(
            actions, settings, "action_ts", punctuality.watermark_seconds
        )
        .groupBy("session_id", session_window)
        .agg(
            format_epoch_second(F.min("second")).alias("start_time"),
            format_epoch_second(F.max("second")).alias("end_time"),
            count("*").alias("action_count"),
            count("category_id").alias("click_count"),
        )
        .drop("session_window")
    )
    with session_settings(visits.sparkSession, _MERGE_BEFORE_SHUFFLE):
        return start_append_stream(
            sessions, settings, "stretches", output, large_state=True
        )


def start_conversions(
    visits: DataFrame,
    settings: StreamSettings,
    output: LiveTable,
    max_wait: int = 30 * SECONDS_PER_MINUTE,
    punctuality: LatenessPolicy = LatenessPolicy(),
) -> StreamJob:
    """Match clicks to orders in the same session and category within ``max_wait`` seconds, as soon as both arrive."""
    events = _category_events(visits, punctuality, "click", "order")
    events = events.withWatermark(
        "action_ts", f"{punctuality.watermark_seconds} seconds"
    )
    clicks = _with_follow_ups(events, "click", max_wait).filter(size("follow_ups") > 0)
    conversions = clicks.withColumn(
        "order", explode(_follow_ups_within(max_wait))
    ).select(
        "session_id",
        "category_id",
        format_epoch_second(col("second")).alias("click_time"),
        format_epoch_second(col("order")).alias("order_time"),
        (col("order") - col("second")).alias("wait_seconds"),
    )
    return start_upsert_stream(
        conversions, settings, "conversions", output, large_state=True
    )


def start_unpaid_alerts(
    visits: DataFrame,
    settings: StreamSettings,
    output: str,
    max_wait: int = 30 * SECONDS_PER_MINUTE,
    punctuality: LatenessPolicy = LatenessPolicy(),
) -> StreamJob:
    """Write one alert per ordered category with no payment in the same session within ``max_wait`` seconds."""
    events = _category_events(visits, punctuality, "order", "pay")
    events = with_closing_watermark(
        events, settings, "action_ts", punctuality.watermark_seconds
    )
    unpaid_orders = _with_follow_ups(events, "order", max_wait).filter(
        size(_follow_ups_within(max_wait)) == 0
    )
    alerts = unpaid_orders.select(
        "session_id",
        "category_id",
        format_epoch_second(col("second")).alias("order_time"),
        format_epoch_second(col("second") + max_wait).alias("due_time"),
    )
    return start_append_stream(alerts, settings, "unpaid", output, large_state=True)


def _session_actions(visits: DataFrame, punctuality: LatenessPolicy) -> DataFrame:
    return punctuality.on_time(visits.filter(is_populated(col("session_id"))))


def _category_events(
    visits: DataFrame, punctuality: LatenessPolicy, *kinds: str
) -> DataFrame:
    events = extract_interactions(
        _session_actions(visits, punctuality), "session_id", "action_ts", "second"
    )
    return events.filter(col("kind").isin(*kinds))


def _with_follow_ups(events: DataFrame, start_kind: str, max_wait: int) -> DataFrame:
    """Return each distinct ``second`` of a ``start_kind`` event with its candidate follow-up timestamps.

    State holds one entry per session, category and ten-minute slot: the timestamps of the slot's start events,
    and those of other events up to ``max_wait`` after the slot. Unlike a stream-stream join, which buffers and
    compares every row for a key, this deduplicates before the shuffle, spreads a skewed session across its
    slots, and bounds each entry's size by the number of seconds it spans.
    """
    window_seconds = _SLOT_SECONDS * (1 + math.ceil(max_wait / _SLOT_SECONDS))
    is_start_event = col("kind") == start_kind
    second = col("second")
    return (
        events.withColumn(
            "window",
            window(
                "action_ts", f"{window_seconds} seconds", f"{_SLOT_SECONDS} seconds"
            ),
        )
        .filter(
            ~is_start_event | (second < unix_seconds("window.start") + _SLOT_SECONDS)
        )
        .groupBy("window", "session_id", "category_id")
        .agg(
            collect_set(when(is_start_event, second)).alias("openings"),
            collect_set(when(~is_start_event, second)).alias("follow_ups"),
        )
        .select(
            "session_id",
            "category_id",
            explode("openings").alias("second"),
            "follow_ups",
        )
    )


def _follow_ups_within(max_wait: int) -> Column:
    return F.filter(
        "follow_ups", lambda follow_up: (follow_up - col("second")).between(0, max_wait)
    )
