"""Live category counts from a stream of visits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds

from shoptide.functions.times import SECONDS_PER_HOUR, floor_to, format_hour
from shoptide.operators.categories import get_top_categories
from shoptide.operators.cohorts import AgeRange, UserDimension, filter_cohort
from shoptide.operators.touches import (
    counts_by_kind,
    summed_counts,
    extract_interactions,
)
from shoptide.sinks.live_table import LiveTable
from shoptide.sinks.tables import replace_partition
from shoptide.streaming.punctuality import LatenessPolicy
from shoptide.streaming.runtime import (
    BatchState,
    StreamJob,
    StreamSettings,
    cached,
    start_foreach_batch,
)

_COUNTS_SCHEMA = (
    "category_id bigint, click_count bigint, order_count bigint, pay_count bigint"
)


def top_categories_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of current top categories."""
    return LiveTable(
        spark, path, f"category_rank int, {_COUNTS_SCHEMA}", key=["category_id"]
    )


def hourly_counts_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of counts per hour and category."""
    return LiveTable(
        spark,
        path,
        f"date_hour string, {_COUNTS_SCHEMA}",
        key=["date_hour", "category_id"],
    )


def start_leading_categories(
    visits: DataFrame,
    settings: StreamSettings,
    output: LiveTable,
    users: DataFrame,
    ages: AgeRange = AgeRange(),
    length: int = 10,
) -> StreamJob:
    """Maintain the cohort's cumulative counts and overwrite the top categories after each micro-batch.

    The cohort is loaded and profiled for skew and size once at startup, so new users are only counted after a
    restart. The join runs per micro-batch because a stream-static join would send all rows for a hot user key to
    one task once the user table is too large to broadcast.
    """
    user_dim = UserDimension(filter_cohort(users, ages))
    state = BatchState(visits.sparkSession, settings, "category_counts", _COUNTS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = user_dim.count_touches(batch_df)
        counts = (
            state.added_to(batch_counts, batch_id)
            .groupBy("category_id")
            .agg(*summed_counts())
        )
        output.replace(get_top_categories(state.leave(counts, batch_id), length))

    return start_foreach_batch(
        extract_interactions(visits, "user_id"),
        settings,
        "leaders",
        process_batch,
        outputs=[output.path],
    )


def start_hourly_counts(
    visits: DataFrame,
    settings: StreamSettings,
    output: LiveTable,
    mistimed_output: str,
    punctuality: LatenessPolicy = LatenessPolicy(),
) -> StreamJob:
    """Maintain counts per event-time hour and quarantine rows that aren't on time, reading each micro-batch once.

    An hourly window is finalized and evicted from state once it can no longer receive on-time rows.
    """
    state_schema = f"hour bigint, {_COUNTS_SCHEMA}, newest bigint, batch_id bigint"
    state = BatchState(visits.sparkSession, settings, "open_hours", state_schema)

    def filter_open_windows(counts: DataFrame, state_df: DataFrame) -> DataFrame:
        watermark = state_df.agg(
            F.max("newest") - punctuality.watermark_seconds
        ).scalar()
        return counts.filter(
            coalesce(col("hour") + SECONDS_PER_HOUR > watermark, lit(True))
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = (
            extract_interactions(punctuality.on_time(batch_df), "second")
            .groupBy(
                floor_to(col("second"), SECONDS_PER_HOUR).alias("hour"), "category_id"
            )
            .agg(
                *counts_by_kind(),
                F.max("second").alias("newest"),
                lit(batch_id).cast("bigint").alias("batch_id"),
            )
        )
        previous_counts = state.added_to(batch_counts.limit(0), batch_id)
        grouped = (
            filter_open_windows(batch_counts, state_df=previous_counts)
            .unionByName(previous_counts)
            .groupBy("hour", "category_id")
        )
        max_exprs = [F.max(name).alias(name) for name in ("newest", "batch_id")]
        with cached(batch_df), cached(
            grouped.agg(*summed_counts(), *max_exprs)
        ) as counts:
            replace_partition(
                punctuality.mistimed(batch_df), mistimed_output, "batch_id", batch_id
            )
            updates_df = counts.filter(col("batch_id") == batch_id)
            output.upsert(
                updates_df.withColumn(
                    "date_hour", format_hour(timestamp_seconds("hour"))
                )
            )
            state.leave(filter_open_windows(counts, state_df=counts), batch_id)

    return start_foreach_batch(
        visits,
        settings,
        "counts_by_hour",
        process_batch,
        outputs=[output.path, mistimed_output],
    )
