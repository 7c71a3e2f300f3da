"""Streaming sources. All topic implementations share the message schema, so jobs can use them interchangeably."""

import re
import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol, get_args

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    monotonically_increasing_id,
    shiftleft,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader

from shoptide.folders import Folder, PartFolder
from shoptide.sources.schemas import MESSAGES, InputError, Schema, to_ddl
from shoptide.sources.tables import read_table

StartPosition = Literal["latest", "earliest"]

_OFFSET_BITS = 48


class Topic(Protocol):
    name: str

    def subscribe(
        self, spark: SparkSession, start_position: StartPosition, checkpoint: str
    ) -> DataFrame:
        """Stream the topic's messages. ``start_position`` is ignored when resuming from an existing checkpoint."""

    def publish(self, messages: DataFrame) -> None:
        """Publish rows with ``msg_key`` and ``msg_value`` columns to the topic."""


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Spark's Kafka connector must be on the classpath.

    ``options`` are passed to the connector, e.g. security settings or ``maxOffsetsPerTrigger`` for rate limiting.
    """

    name: str
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(
        self, spark: SparkSession, start_position: StartPosition, checkpoint: str
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self._connection())
        return parse_kafka_records(
            reader.options(
                subscribe=self.name,
                startingOffsets=_validate_start_position(start_position),
            ).load()
        )

    def publish(self, messages: DataFrame) -> None:
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format("kafka").options(
            topic=self.name, **self._connection()
        ).save()

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a directory of Parquet files with the message schema.

    Producers write at most ``segment_messages`` messages per file. Each micro-batch reads as many whole files as
    are guaranteed to fit in ``max_messages_per_batch``, oldest first. The rest are deferred, never skipped.
    """

    name: str
    path: str
    max_messages_per_batch: int | None = None
    segment_messages: int = 1_000_000

    def __post_init__(self) -> None:
        if (
            self.max_messages_per_batch is not None
            and self.max_messages_per_batch < self.segment_messages
        ):
            raise ValueError(
                f"a batch must have room for one segment of {self.segment_messages} messages"
            )

    def subscribe(
        self, spark: SparkSession, start_position: StartPosition, checkpoint: str
    ) -> DataFrame:
        files_per_batch = (
            self.max_messages_per_batch
            and self.max_messages_per_batch // self.segment_messages
        )
        messages = read_parquet_stream(spark, self.path, MESSAGES, files_per_batch)
        if _validate_start_position(start_position) == "earliest":
            return messages
        mtime_micros = unix_micros("_metadata.file_modification_time")
        positions_dir = PartFolder(spark, f"{checkpoint}/start_positions")
        if not positions_dir.is_complete(self.name):
            positions_dir.write_part(
                self.name, self.read(spark).agg(F.max(mtime_micros).alias("micros"))
            )
        cutoff_micros = (
            spark.read.parquet(positions_dir.child(self.name)).first().micros
        )
        return messages.filter(mtime_micros > (cutoff_micros or 0))

    def publish(self, messages: DataFrame) -> None:
        """Append messages with a broker-style ID and ingestion time. Concurrent writers are not supported."""
        last_id = self.read(messages.sparkSession).agg(F.max("msg_id")).first()[0] or 0
        message_id = monotonically_increasing_id() + (last_id + 1)
        enriched_df = messages.withColumns(
            {"msg_id": message_id, "received_at": current_timestamp()}
        )
        self._segments(enriched_df).mode("append").parquet(self.path)

    def restore(self, messages: DataFrame) -> None:
        """Load historical messages unchanged into an empty topic, so they are consumed in ingestion order.

        Spark orders files only by modification time, so the file system must support setting it.
        """
        spark = messages.sparkSession
        topic_dir = Folder(spark, self.path)
        staging_dir = Folder(spark, f"{self.path}/_restoring")
        if topic_dir.names():
            raise InputError(
                f"{self.path} is in use; messages can only be restored to a new topic"
            )
        self._segments(messages.orderBy("received_at", "msg_id")).parquet(
            staging_dir.path
        )
        segments = sorted(
            staging_dir.data_files(),
            key=lambda name: [int(number) for number in re.findall("[0-9]+", name)],
        )
        base_mtime_millis = time.time_ns() // 1_000_000 - len(segments)
        for index, name in enumerate(segments):
            topic_dir.take_in(staging_dir.child(name), name, base_mtime_millis + index)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the topic as a batch DataFrame."""
        return read_table(spark, self.path, to_ddl(MESSAGES))

    def _segments(self, messages: DataFrame) -> DataFrameWriter:
        return messages.select(*MESSAGES).write.option(
            "maxRecordsPerFile", self.segment_messages
        )


def parse_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to the message schema, deriving ``msg_id`` from the partition and offset."""
    message_id = shiftleft(col("partition").cast("bigint"), _OFFSET_BITS) + col(
        "offset"
    )
    return records.select(
        message_id.alias("msg_id"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def read_parquet_stream(
    spark: SparkSession, path: str, schema: Schema, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory, creating it if it doesn't exist.

    Each micro-batch reads the oldest ``files_per_batch`` new files (all if unset) and defers the rest.
    """
    return (
        _file_stream_reader(spark, path, files_per_batch)
        .schema(to_ddl(schema))
        .parquet(path)
    )


def read_text_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from the UTF-8 files in a directory, using the file modification time as ``received_at``.

    Rate limiting works as in ``read_parquet_stream``. Lines end with LF, CR or CRLF. A byte order mark at the start
    of a file is stripped.
    """
    return (
        _file_stream_reader(spark, path, files_per_batch)
        .text(path)
        .select(
            col("_metadata.file_modification_time").alias("received_at"),
            col("value").alias("line_text"),
        )
    )


def read_socket_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines from a TCP socket. Sockets aren't replayable, so the job can't resume from a checkpoint."""
    lines = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return lines.select(
        col("timestamp").alias("received_at"), col("value").alias("line_text")
    )


def _file_stream_reader(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataStreamReader:
    Folder(spark, path).create()
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def _validate_start_position(start_position: StartPosition) -> StartPosition:
    if start_position not in get_args(StartPosition):
        raise ValueError(
            f"start position must be 'latest' or 'earliest', not {start_position!r}"
        )
    return start_position
