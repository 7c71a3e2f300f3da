"""Reports that replay retained messages through the streaming order jobs."""

import math

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.numbers import format_amount
from shoptide.functions.times import instant
from shoptide.operators.turnover import TURNOVER_HASH
from shoptide.plans import sql_terms as sql
from shoptide.sinks.hash_store import open_folder_hash_store
from shoptide.sinks.tables import replace_partition
from shoptide.sources.tables import load_table, read_table
from shoptide.sources.topics import FolderTopic
from shoptide.streaming import deduplication, turnover
from shoptide.streaming.archive import read_archive, start_archive, subscribe_all
from shoptide.streaming.replay import Replay, replay
from shoptide.streaming.runtime import StreamJob, StreamSettings, checkpoint_tuning
from shoptide.workspace import run_folder

# Arrival time at which the turnover job is stopped and restarted.
RESTART_TIME = "2017-10-16 00:00:00"


def stream_province_turnover(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Maintain cumulative turnover per province, printing and publishing it after every micro-batch."""
    run_dir = run_folder(spark, "province_turnover")
    table = turnover.totals_table(spark, f"{run_dir}/totals")
    store = open_folder_hash_store(spark, f"{run_dir}/hashes")
    publishers = [table.replace, turnover.print_report, turnover.hash_publisher(store)]
    messages = load_table(spark, data_dir, "order_messages")
    replay(
        messages,
        run_dir,
        turnover.start_running_turnover,
        publishers,
        f"{run_dir}/quarantine",
        strict,
    )
    totals = table.read()
    return totals.select(
        "province_id", "turnover", format_amount(totals.turnover).alias("turnover_text")
    )


STREAM_PROVINCE_TURNOVER_SQL = f"""
    SELECT province_id, turnover, {sql.amount_text("turnover")} AS turnover_text
    FROM (SELECT province_id, {sql.TURNOVER_AGGREGATES} FROM {sql.SENT_ORDERS} GROUP BY province_id)"""


def stream_turnover_resume(
    spark: SparkSession, data_dir: str, restart_time: str = RESTART_TIME
) -> DataFrame:
    """Stop the turnover job and restart it from its checkpoint, recording the totals after each run."""
    run_dir = run_folder(spark, "turnover_resume")
    table = turnover.totals_table(spark, f"{run_dir}/totals")
    backfill = Replay(
        {"orders": _load_order_messages(spark, data_dir)},
        run_dir,
        cuts=[instant(restart_time)],
    )

    def start_job(settings: StreamSettings) -> StreamJob:
        return turnover.start_running_turnover(
            backfill.stream("orders"), settings, [table.replace]
        )

    for run_no in backfill.run_by_period(start_job):
        replace_partition(table.read(), f"{run_dir}/runs", "run_no", run_no)
    return read_table(spark, f"{run_dir}/runs", f"run_no int, {turnover.TOTALS_SCHEMA}")


STREAM_TURNOVER_RESUME_SQL = f"""
    SELECT 1 AS run_no, province_id, {sql.TURNOVER_AGGREGATES} FROM {sql.SENT_ORDERS}
    WHERE {sql.ARRIVAL} < '{RESTART_TIME}' GROUP BY province_id
    UNION ALL SELECT 2, province_id, {sql.TURNOVER_AGGREGATES} FROM {sql.SENT_ORDERS} GROUP BY province_id"""


def stream_paced_catch_up(
    spark: SparkSession, data_dir: str, messages_per_batch: int = 10_000
) -> DataFrame:
    """Process an order backlog in rate-limited micro-batches, publishing turnover and logging each batch's input."""
    run_dir = run_folder(spark, "paced_catch_up")
    topic = FolderTopic(
        "orders",
        f"{run_dir}/orders",
        messages_per_batch,
        math.ceil(messages_per_batch / 4),
    )
    topic.restore(load_table(spark, data_dir, "order_messages"))

    settings = StreamSettings(f"{run_dir}/checkpoint")
    journal_path = f"{run_dir}/journal"
    publishers = [
        turnover.hash_publisher(open_folder_hash_store(spark, f"{run_dir}/hashes"))
    ]
    backlog = topic.subscribe(spark, "earliest", settings.checkpoint)
    with checkpoint_tuning(spark, settings):
        turnover.start_running_turnover(
            backlog, settings, publishers, journal=journal_path, pace=messages_per_batch
        ).wait()
    return turnover.read_journal(spark, journal_path)


def turnover_hash_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running totals into a pre-populated hash store without deleting existing entries."""
    run_dir = run_folder(spark, "turnover_hash")
    store = open_folder_hash_store(spark, f"{run_dir}/hashes")
    store.upsert(load_table(spark, data_dir, "hash_entries"))
    publishers = [turnover.hash_publisher(store)]
    replay(
        _load_order_messages(spark, data_dir),
        run_dir,
        turnover.start_running_turnover,
        publishers,
    )
    return store.read()


TURNOVER_HASH_UPSERT_SQL = f"""
    WITH published AS (
        SELECT '{TURNOVER_HASH}' AS hash_key, province_id::VARCHAR AS hash_field, turnover_text
        FROM ({STREAM_PROVINCE_TURNOVER_SQL})
    )
    SELECT hash_key, hash_field, coalesce(turnover_text, hash_value) AS hash_value
    FROM hash_entries FULL JOIN published USING (hash_key, hash_field)"""


def stream_sliding_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count and turnover per province over five-second windows that slide by three seconds."""
    run_dir = run_folder(spark, "sliding_turnover")
    table = turnover.window_totals_table(spark, f"{run_dir}/windows")
    replay(
        _load_order_messages(spark, data_dir),
        run_dir,
        turnover.start_sliding_turnover,
        table,
    )
    return table.read()


STREAM_SLIDING_TURNOVER_SQL = f"""
    SELECT window_start, province_id, {sql.TURNOVER_AGGREGATES}
    FROM (SELECT *, {sql.arrival_interval(3)} - to_seconds(unnest([0, 3])) AS window_start FROM {sql.SENT_ORDERS})
    WHERE {sql.ARRIVAL} < window_start + INTERVAL 5 SECOND GROUP BY ALL"""


def stream_dedup_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain turnover per province, deduplicating orders that the topic redelivers."""
    run_dir = run_folder(spark, "deduplicated_turnover")
    table = deduplication.deduplicated_totals_table(spark, f"{run_dir}/totals")
    replay(
        _load_order_messages(spark, data_dir),
        run_dir,
        deduplication.start_deduplicated_turnover,
        table,
    )
    return table.read()


STREAM_DEDUP_TURNOVER_SQL = f"""
    WITH marked AS (
        SELECT *, coalesce(order_id, '') = ''
                  OR row_number() OVER (PARTITION BY order_id ORDER BY received_at, msg_id) = 1 AS kept
        FROM {sql.SENT_ORDERS}
    )
    SELECT province_id, count(*) FILTER (kept) AS order_count,
           coalesce(sum(price) FILTER (kept), 0)::DECIMAL(28, 2) AS turnover,
           count(*) FILTER (NOT kept) AS dropped_count
    FROM marked GROUP BY province_id"""


def stream_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscribe to the order and text topics, and write each raw message to an archive table exactly once."""
    run_dir = run_folder(spark, "message_archive")
    topic_tables = {"orders": "order_messages", "texts": "text_messages"}
    backfill = Replay(
        {
            topic: load_table(spark, data_dir, table)
            for topic, table in topic_tables.items()
        },
        run_dir,
    )
    topics = [FolderTopic(topic, backfill.inbox(topic)) for topic in topic_tables]

    def start_job(settings: StreamSettings) -> StreamJob:
        messages = subscribe_all(spark, topics, "earliest", settings.checkpoint)
        return start_archive(messages, settings, f"{run_dir}/archive")

    backfill.run(start_job)
    archived = read_archive(spark, f"{run_dir}/archive")
    return archived.select("topic", "msg_id", "date_hour", "msg_key", "msg_value")


STREAM_MESSAGE_ARCHIVE_SQL = f"""
    SELECT topic, msg_id, {sql.format_hour(sql.ARRIVAL)} AS date_hour, msg_key, msg_value
    FROM (SELECT 'orders' AS topic, * FROM order_messages UNION ALL SELECT 'texts', * FROM text_messages)"""


def _load_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "order_messages").drop("msg_key")
