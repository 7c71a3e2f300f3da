"""Live turnover per province from a stream of order messages."""

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shoptide.functions.numbers import TURNOVER_TYPE
from shoptide.functions.times import format_time
from shoptide.operators import orders, turnover
from shoptide.operators.skew import lookup_join
from shoptide.session import session_settings
from shoptide.sinks.hash_store import HashStore
from shoptide.sinks.live_table import LiveTable
from shoptide.sinks.tables import replace_partition
from shoptide.sources.tables import read_table
from shoptide.streaming.runtime import (
    BatchState,
    StreamJob,
    StreamSettings,
    cached,
    meanwhile,
    start_foreach_batch,
    start_upsert_stream,
)

Publisher = Callable[[DataFrame], None]

TOTALS_SCHEMA = f"province_id int, order_count bigint, turnover {TURNOVER_TYPE}"

# Up to this batch size, job scheduling overhead dominates processing time.
_SMALL_BATCH_MESSAGES = 20_000
_SMALL_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
}


def totals_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of running totals per province."""
    return LiveTable(spark, path, TOTALS_SCHEMA, key=["province_id"])


def window_totals_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of totals per window and province."""
    return LiveTable(
        spark,
        path,
        f"window_start timestamp, {TOTALS_SCHEMA}",
        key=["window_start", "province_id"],
    )


def print_report(totals: DataFrame) -> None:
    """Print the batch time and one ``province--->amount`` line per province."""
    report = totals.select(format_time(col("batch_time")), turnover.report_line())
    for batch_time, lines in groupby(
        report.toLocalIterator(prefetchPartitions=True), key=itemgetter(0)
    ):
        print(f"Turnover at {batch_time}")
        for _, line in lines:
            print(line)


def hash_publisher(
    store: HashStore, hash_key: str = turnover.TURNOVER_HASH
) -> Publisher:
    """Create a publisher that upserts one hash field per province with its formatted total."""
    return lambda totals: store.upsert(turnover.hash_entries(totals, hash_key))


def read_journal(spark: SparkSession, path: str) -> DataFrame:
    """Read each message's 1-based batch number and, for orders, the province's turnover after that batch."""
    return read_table(
        spark,
        path,
        f"msg_id bigint, batch_no bigint, province_id int, turnover {TURNOVER_TYPE}",
    )


def start_running_turnover(
    messages: DataFrame,
    settings: StreamSettings,
    publishers: Sequence[Publisher],
    quarantine: str | None = None,
    strict: bool = False,
    journal: str | None = None,
    pace: int | None = None,
) -> StreamJob:
    """Maintain running totals and send a full snapshot, with ``batch_time``, to every publisher after each batch.

    Invalid order messages are written to the ``quarantine`` directory, if set. With ``strict`` they fail the
    batch instead. The ``journal`` directory, if set, gets one row per message; see ``read_journal``. Each message is
    read and decoded once for all outputs. ``pace`` is the source's maximum number of messages per batch, if any.
    When that limit is small, the outputs are written concurrently, with one job each.
    """
    if not publishers:
        raise ValueError("running turnover needs at least one publisher")
    quarantine = None if strict else quarantine
    state = BatchState(
        messages.sparkSession, settings, "province_totals", TOTALS_SCHEMA
    )
    agg_exprs = [
        F.sum("order_count").alias("order_count"),
        F.sum("turnover").cast(TURNOVER_TYPE).alias("turnover"),
    ]

    def compute_totals(batch: DataFrame, batch_id: int) -> DataFrame:
        deltas = orders.filter_valid_orders(batch).selectExpr(
            "province_id", "1L AS order_count", "price AS turnover"
        )
        return state.added_to(deltas, batch_id).groupBy("province_id").agg(*agg_exprs)

    def write_side_outputs(
        batch: DataFrame, batch_id: int, join_totals: Callable[[DataFrame], DataFrame]
    ) -> None:
        if quarantine:
            replace_partition(
                orders.filter_rejected_messages(batch), quarantine, "batch_id", batch_id
            )
        if journal:
            entries = join_totals(batch.selectExpr("msg_id", "province_id"))
            replace_partition(
                entries.drop("order_count"), journal, "batch_no", batch_id + 1
            )

    def publish(totals: DataFrame) -> None:
        snapshot = totals.withColumn("batch_time", lit(datetime.now(timezone.utc)))
        for publisher in publishers:
            publisher(snapshot)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            totals = state.leave(compute_totals(batch, batch_id), batch_id)
            write_side_outputs(
                batch,
                batch_id,
                lambda df: lookup_join(df, totals, ["province_id"], "left"),
            )
        publish(totals)

    def process_small_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with session_settings(spark, _SMALL_BATCH_SETTINGS), cached(batch):
            totals = compute_totals(batch, batch_id)

            def join_totals(df: DataFrame) -> DataFrame:
                return df.join(totals.hint("shuffle_hash"), "province_id", "left")

            writes = [
                lambda: write_side_outputs(batch, batch_id, join_totals),
                lambda: state.leave(totals, batch_id),
            ]
            with meanwhile(spark, *writes):
                publish(totals)

    handler = (
        process_small_batch
        if pace is not None and pace <= _SMALL_BATCH_MESSAGES
        else process_batch
    )
    rejected_payload = when(col("status") != "ok", col("msg_value"))
    decoded = orders.decode(messages, strict).withColumn("msg_value", rejected_payload)
    return start_foreach_batch(
        decoded,
        settings,
        "turnover",
        handler,
        outputs=filter(None, [quarantine, journal]),
    )


def start_sliding_turnover(
    messages: DataFrame,
    settings: StreamSettings,
    output: LiveTable,
    window_seconds: int = 5,
    slide_seconds: int = 3,
    disorder_seconds: int = 60,
) -> StreamJob:
    """Maintain totals per sliding arrival-time window, evicting state ``disorder_seconds`` after a window ends."""
    window = F.window(
        "received_at", f"{window_seconds} seconds", f"{slide_seconds} seconds"
    )
    order_stream = orders.parse_orders(messages).withWatermark(
        "received_at", f"{disorder_seconds} seconds"
    )
    totals = turnover.totals_by_province(order_stream, window).withColumn(
        "window_start", col("window.start")
    )
    return start_upsert_stream(totals, settings, "windows", output)
