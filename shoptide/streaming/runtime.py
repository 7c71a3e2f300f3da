"""Lifecycle management for streaming jobs."""

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, timestamp_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shoptide.folders import Folder, PartFolder
from shoptide.session import LOCAL_DISK_STREAM_SETTINGS, session_settings
from shoptide.sinks.live_table import LiveTable
from shoptide.sources.schemas import InputError
from shoptide.sources.topics import read_parquet_stream

_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Seconds since the epoch, later than any timestamp with a four-digit year.
_END_SIGNAL_TIME = 10**12
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamSettings:
    """Runtime configuration for a streaming job.

    Attributes:
        checkpoint: Shared directory for source offsets and state. The job resumes from an existing checkpoint
            or starts from scratch with a new one. A job's output directories are tied to its checkpoint.
        interval_seconds: Trigger interval. If ``None``, the job processes all available data and stops.
        state_partitions: Number of state store partitions, fixed on the first run. Most jobs default to the
            session's number of shuffle partitions.
        input_ends: Whether the next batch is the final input, after which all open windows and sessions are closed.
    """

    checkpoint: str
    interval_seconds: float | None = None
    state_partitions: int | None = None
    input_ends: bool = False

    def __post_init__(self) -> None:
        if self.input_ends and self.interval_seconds is not None:
            raise ValueError(
                "the input can only end in a run that stops; leave interval_seconds unset"
            )


class StreamJob:
    """A handle to a running job. Each job is a single query, so all its outputs come from one read of the input."""

    def __init__(self, query: StreamingQuery) -> None:
        self.query = query

    def wait(self) -> None:
        """Block until the job terminates, raising its exception if it failed. An interrupt stops the job."""
        try:
            self.query.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        self.query.stop()


class BatchState:
    """A small state table persisted between micro-batches in the job's checkpoint directory.

    It lets a job use batch operators for their skew handling, which Spark's stateful operators lack.
    A retried batch starts from the same state snapshot, which prevents double counting.
    """

    def __init__(
        self, spark: SparkSession, settings: StreamSettings, name: str, schema: str
    ) -> None:
        self._folder = PartFolder(spark, f"{settings.checkpoint}/{name}")
        self._schema = schema

    def added_to(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Union ``df`` with the state saved by the batch before ``batch_id``, if any."""
        return (
            df.unionByName(self._read(df.sparkSession, batch_id - 1))
            if batch_id > 0
            else df
        )

    def leave(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Save ``df`` as the state for the next batch and read it back."""
        self._folder.write_part(self._part(batch_id), df)
        self._folder.discard_own_parts(
            keep=[self._part(batch_id - 1), self._part(batch_id)]
        )
        return self._read(df.sparkSession, batch_id)

    def _read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(self._schema).parquet(
            self._folder.child(self._part(batch_id))
        )

    @staticmethod
    def _part(batch_id: int) -> str:
        return f"after-{batch_id:012d}"


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache ``batch`` for the duration of the ``with`` block to avoid recomputation."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def meanwhile(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run ``actions`` concurrently with the ``with`` block, in the same job group.

    On exit, wait for all actions to finish and raise if any of them failed.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
        for future in futures:
            future.result()


def checkpoint_tuning(
    spark: SparkSession, settings: StreamSettings
) -> AbstractContextManager[None]:
    """Return a context manager that tunes checkpoint writes for the checkpoint's file system."""
    is_local = Folder(spark, settings.checkpoint).is_on_local_disk()
    return session_settings(spark, LOCAL_DISK_STREAM_SETTINGS if is_local else {})


def start_foreach_batch(
    stream: DataFrame,
    settings: StreamSettings,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    large_state: bool = False,
    outputs: Iterable[str] = (),
) -> StreamJob:
    """Start a query that calls ``process_batch`` with each micro-batch and its ID, with at-least-once semantics.

    Set ``large_state`` to use RocksDB for state that grows with traffic. ``outputs`` are the directories that
    ``process_batch`` writes to; they must be empty or absent when starting from a new checkpoint.
    """
    for path in outputs:
        _validate_output_path(stream.sparkSession, settings, name, path)
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start_query(stream.sparkSession, writer, settings, name, large_state)


def start_upsert_stream(
    aggregates: DataFrame,
    settings: StreamSettings,
    name: str,
    output: LiveTable,
    large_state: bool = False,
) -> StreamJob:
    """Start a query that upserts each micro-batch's updated aggregates into ``output``."""

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        output.upsert(updates_df)

    return start_foreach_batch(
        aggregates, settings, name, upsert_batch, "update", large_state, [output.path]
    )


def start_append_stream(
    stream: DataFrame,
    settings: StreamSettings,
    name: str,
    path: str,
    *partition_by: str,
    large_state: bool = False,
) -> StreamJob:
    """Start a query that appends rows to a Parquet directory with exactly-once semantics."""
    _validate_output_path(stream.sparkSession, settings, name, path)
    writer = stream.writeStream.format("parquet").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start_query(stream.sparkSession, writer, settings, name, large_state)


def with_end_signal(
    events: DataFrame, settings: StreamSettings, time_column: str
) -> DataFrame:
    """Add a sentinel row with a far-future timestamp and all other columns null if ``settings.input_ends`` is set.

    The sentinel is streamed from a control directory under the checkpoint. Its window never closes, so it never
    appears in the output.
    """
    spark = events.sparkSession
    control_path = f"{settings.checkpoint}/end_of_input"
    if settings.input_ends:
        sentinel_df = spark.range(1, numPartitions=1).select(
            timestamp_seconds(lit(_END_SIGNAL_TIME)).alias(time_column)
        )
        sentinel_df.write.mode("append").parquet(control_path)
    sentinel_stream = read_parquet_stream(
        spark, control_path, {time_column: "timestamp"}
    )
    return events.unionByName(sentinel_stream, allowMissingColumns=True)


def with_closing_watermark(
    events: DataFrame, settings: StreamSettings, time_column: str, delay_seconds: int
) -> DataFrame:
    """Set a watermark that also advances past all events when the input ends.

    This needs a sentinel row because Spark only advances a watermark when it sees a later event time.
    """
    return with_end_signal(events, settings, time_column).withWatermark(
        time_column, f"{delay_seconds} seconds"
    )


def _validate_output_path(
    spark: SparkSession, settings: StreamSettings, name: str, path: str
) -> None:
    """Reject a non-empty output path for a new query, whose batch IDs and totals reset and would mix with old data."""
    if (
        not Folder(spark, settings.checkpoint).contains(name)
        and Folder(spark, path).names()
    ):
        raise InputError(
            f"{path} holds the output of another checkpoint; a new checkpoint needs a new folder"
        )


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    settings: StreamSettings,
    name: str,
    large_state: bool,
) -> StreamJob:
    if settings.interval_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{settings.interval_seconds} seconds")
    state_conf = dict(_ROCKSDB_STATE_SETTINGS) if large_state else {}
    if settings.state_partitions:
        state_conf["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    # A query copies the session config at startup, so the overrides are only needed during start().
    with _QUERY_START_LOCK, session_settings(spark, state_conf):
        return StreamJob(
            writer.option("checkpointLocation", f"{settings.checkpoint}/{name}").start()
        )
