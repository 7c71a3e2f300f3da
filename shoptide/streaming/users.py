"""User last-seen and block list tables, maintained from a stream of visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from shoptide.functions.times import MICROS_PER_SECOND, SECONDS_PER_MINUTE
from shoptide.operators.timeline import with_trailing_sum
from shoptide.operators.visits import filter_clicks, filter_identified_users
from shoptide.sinks.live_table import LiveTable
from shoptide.streaming.punctuality import LatenessPolicy
from shoptide.streaming.runtime import (
    BatchState,
    StreamJob,
    StreamSettings,
    cached,
    start_foreach_batch,
)

_RECENCY_COLUMNS = ("action_time", "received_at", "session_id", "page_id")


def last_seen_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of each user's latest action. An older action never overwrites a newer one."""
    schema = "user_id bigint, action_time string, received_at timestamp, session_id string, page_id bigint"
    return LiveTable(spark, path, schema, key=["user_id"], combine=_latest_actions)


def block_list_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of flagged users, which keeps each user's earliest flag time and peak click count."""
    schema = "user_id bigint, flagged_at timestamp, peak_clicks bigint"
    return LiveTable(spark, path, schema, key=["user_id"], combine=_merge_flags)


def start_last_seen(
    visits: DataFrame,
    settings: StreamSettings,
    output: LiveTable,
    punctuality: LatenessPolicy = LatenessPolicy(),
) -> StreamJob:
    """Upsert each user's latest action. Late rows are always accepted; future-dated rows are dropped.

    Writes are merged with existing rows, so a query with a new checkpoint can reuse an existing table.
    """
    actions = punctuality.not_early(filter_identified_users(visits)).select(
        "user_id", *_RECENCY_COLUMNS
    )
    return start_foreach_batch(
        actions,
        settings,
        "last_seen",
        lambda batch, _: output.upsert(_latest_actions(batch)),
    )


def start_flood_watch(
    visits: DataFrame,
    settings: StreamSettings,
    output: LiveTable,
    max_clicks: int = 9,
    window_seconds: int = 2 * SECONDS_PER_MINUTE,
    disorder_seconds: int = SECONDS_PER_MINUTE,
) -> StreamJob:
    """Add users to the block list when more than ``max_clicks`` of their clicks arrive within ``window_seconds``.

    Each batch is evaluated together with recent clicks from earlier batches. Older clicks are evicted from state.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    retention_micros = window_micros + disorder_seconds * MICROS_PER_SECOND
    state = BatchState(
        visits.sparkSession,
        settings,
        "recent_clicks",
        "user_id bigint, micros bigint, clicks bigint",
    )
    click_stream = filter_clicks(filter_identified_users(visits)).select(
        "user_id", unix_micros("received_at").alias("micros"), lit(1).alias("clicks")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            _sum_clicks_by_timestamp(state.added_to(batch, batch_id))
        ) as clicks:
            rolling_counts = with_trailing_sum(
                clicks, "user_id", "micros", "clicks", window_micros, "peak_clicks"
            )
            violations = rolling_counts.filter(col("peak_clicks") > max_clicks)
            output.upsert(
                _merge_flags(
                    violations.withColumn("flagged_at", timestamp_micros("micros"))
                )
            )

            latest_micros = clicks.agg(F.max("micros")).scalar()
            state.leave(
                clicks.filter(col("micros") >= latest_micros - retention_micros),
                batch_id,
            )

    return start_foreach_batch(
        click_stream, settings, "flood_watch", process_batch, outputs=[output.path]
    )


def _latest_actions(actions: DataFrame) -> DataFrame:
    return (
        actions.groupBy("user_id")
        .agg(F.max(struct(*_RECENCY_COLUMNS)).alias("latest"))
        .select("user_id", "latest.*")
    )


def _merge_flags(flags: DataFrame) -> DataFrame:
    return flags.groupBy("user_id").agg(
        F.min("flagged_at").alias("flagged_at"),
        F.max("peak_clicks").alias("peak_clicks"),
    )


def _sum_clicks_by_timestamp(user_clicks: DataFrame) -> DataFrame:
    return user_clicks.groupBy("user_id", "micros").agg(F.sum("clicks").alias("clicks"))
