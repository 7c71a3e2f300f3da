"""Archives of raw messages and lines, for later replay."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shoptide.functions.times import format_hour
from shoptide.sources.schemas import MESSAGES, to_ddl
from shoptide.sources.tables import read_table
from shoptide.sources.topics import StartPosition, Topic
from shoptide.streaming.runtime import StreamJob, StreamSettings, start_append_stream


def subscribe_all(
    spark: SparkSession,
    topics: Sequence[Topic],
    start_position: StartPosition,
    checkpoint: str,
) -> DataFrame:
    """Union several topics into a single stream with a ``topic`` column.

    The checkpoint identifies topics by their index when sorted by name, so changing the set of topics requires
    a new checkpoint.
    """
    streams = [
        topic.subscribe(spark, start_position, checkpoint).withColumn(
            "topic", lit(topic.name)
        )
        for topic in sorted(topics, key=lambda topic: topic.name)
    ]
    return reduce(DataFrame.union, streams)


def start_archive(
    messages: DataFrame, settings: StreamSettings, output: str
) -> StreamJob:
    """Archive each message exactly once, partitioned by ``topic`` and ``date_hour``."""
    archive_df = messages.withColumn("date_hour", format_hour(col("received_at")))
    return start_append_stream(
        archive_df, settings, "archive", output, "topic", "date_hour"
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived messages from all committed batches."""
    return read_table(
        spark, path, f"topic string, date_hour string, {to_ddl(MESSAGES)}"
    )


def start_line_archive(
    lines: DataFrame, settings: StreamSettings, output: str
) -> StreamJob:
    """Archive each raw line of a text stream exactly once, along with its ingestion time."""
    return start_append_stream(lines, settings, "line_archive", output)


def read_line_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived lines from all committed batches."""
    return read_table(spark, path, "received_at timestamp, line_text string")
