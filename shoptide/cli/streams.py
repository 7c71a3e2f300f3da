"""Subcommands for the streaming jobs."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shoptide.cli.options import (
    AGES_OPTION,
    LENGTH_OPTION,
    OUTPUT_OPTION,
    TOPIC_OPTION,
    USERS_TABLE_OPTION,
    CommandRegistry,
    Option,
    read_line_stream,
    optional_option,
    required_option,
    open_hash_store,
    flag_option,
    topic_at,
    read_visit_stream,
)
from shoptide.functions.text import STOP_TOKENS
from shoptide.operators.cohorts import AgeRange
from shoptide.sources.schemas import USERS
from shoptide.sources.tables import open_table
from shoptide.streaming import (
    categories,
    deduplication,
    sessions,
    turnover,
    users,
    words,
)
from shoptide.streaming.archive import start_archive, start_line_archive, subscribe_all
from shoptide.streaming.runtime import StreamJob, StreamSettings

commands = CommandRegistry()

START_OFFSET_OPTION = optional_option(
    "--start",
    "where a new checkpoint starts reading",
    "latest",
    choices=["latest", "earliest"],
)
LINES_OPTION = required_option(
    "--lines", "socket://host:port, or a folder of text files"
)
VISIT_STREAM_OPTION = required_option(
    "--visits", "folder in which visits arrive as Parquet files"
)


def streaming_options(interval_seconds: int) -> tuple[Option, ...]:
    """Return the options shared by all streaming jobs."""
    return (
        required_option("--checkpoint", "shared folder that the job resumes from"),
        optional_option(
            "--interval", "seconds between batches", interval_seconds, type=int
        ),
        optional_option(
            "--state-partitions",
            "number of state stores, fixed at the first start",
            type=int,
        ),
        flag_option("--catch-up", "work off what has arrived, then stop"),
        flag_option(
            "--input-ends", "as --catch-up, and close all open windows for good"
        ),
    )


@commands.declare(
    TOPIC_OPTION,
    START_OFFSET_OPTION,
    required_option("--store", "redis://host:port, or a folder"),
    optional_option(
        "--quarantine",
        "folder for the messages that are no orders; by default inside the checkpoint",
    ),
    flag_option("--strict", "fail on a message that is no order"),
    *streaming_options(1),
)
def running_turnover(spark: SparkSession, args: Namespace) -> None:
    """Maintain running turnover per province, printing and publishing it after every micro-batch."""
    publishers = [
        turnover.print_report,
        turnover.hash_publisher(open_hash_store(spark, args.store)),
    ]
    quarantine_path = args.quarantine or f"{args.checkpoint}/quarantined_messages"
    messages = _read_messages(spark, args)
    _run_streaming_job(
        args,
        turnover.start_running_turnover,
        messages,
        publishers,
        quarantine_path,
        args.strict,
    )


@commands.declare(
    TOPIC_OPTION, START_OFFSET_OPTION, OUTPUT_OPTION, *streaming_options(1)
)
def sliding_turnover(spark: SparkSession, args: Namespace) -> None:
    """Aggregate turnover per province over five-second windows that slide by three seconds."""
    sink = turnover.window_totals_table(spark, args.output)
    _run_streaming_job(
        args, turnover.start_sliding_turnover, _read_messages(spark, args), sink
    )


@commands.declare(
    TOPIC_OPTION, START_OFFSET_OPTION, OUTPUT_OPTION, *streaming_options(1)
)
def deduplicated_turnover(spark: SparkSession, args: Namespace) -> None:
    """Maintain running turnover per province over deduplicated orders."""
    sink = deduplication.deduplicated_totals_table(spark, args.output)
    _run_streaming_job(
        args,
        deduplication.start_deduplicated_turnover,
        _read_messages(spark, args),
        sink,
    )


@commands.declare(
    required_option(
        "--topics", "kafka://host:port/name, or folders", type=topic_at, nargs="+"
    ),
    START_OFFSET_OPTION,
    OUTPUT_OPTION,
    *streaming_options(60),
)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive raw messages from the given topics to a table with exactly-once semantics."""
    _run_streaming_job(
        args,
        start_archive,
        subscribe_all(spark, args.topics, args.start, args.checkpoint),
        args.output,
    )


@commands.declare(LINES_OPTION, OUTPUT_OPTION, *streaming_options(5))
def archive_lines(spark: SparkSession, args: Namespace) -> None:
    """Archive a line stream to a table with exactly-once semantics."""
    _run_streaming_job(
        args, start_line_archive, read_line_stream(spark, args.lines), args.output
    )


@commands.declare(LINES_OPTION, OUTPUT_OPTION, *streaming_options(5))
def interval_words(spark: SparkSession, args: Namespace) -> None:
    """Compute per-interval word counts over a line stream."""
    _run_streaming_job(
        args,
        words.start_interval_counts,
        read_line_stream(spark, args.lines),
        args.output,
        args.interval,
    )


@commands.declare(
    TOPIC_OPTION, START_OFFSET_OPTION, OUTPUT_OPTION, *streaming_options(1)
)
def running_words(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word counts over a topic."""
    sink = words.running_counts_table(spark, args.output)
    _run_streaming_job(
        args, words.start_running_counts, _read_messages(spark, args), sink, "msg_value"
    )


@commands.declare(
    LINES_OPTION,
    OUTPUT_OPTION,
    optional_option("--stop-tokens", "words to leave out", STOP_TOKENS, nargs="*"),
    *streaming_options(5),
)
def filtered_words(spark: SparkSession, args: Namespace) -> None:
    """Maintain running word counts over a line stream, excluding stop tokens."""
    lines = read_line_stream(spark, args.lines)
    sink = words.running_counts_table(spark, args.output)
    _run_streaming_job(
        args, words.start_running_counts, lines, sink, "line_text", args.stop_tokens
    )


@commands.declare(
    TOPIC_OPTION, START_OFFSET_OPTION, OUTPUT_OPTION, *streaming_options(60)
)
def trending_words(spark: SparkSession, args: Namespace) -> None:
    """Every five minutes, emit the words in a topic with the largest increase in frequency."""
    _run_streaming_job(
        args, words.start_trending_words, _read_messages(spark, args), args.output
    )


@commands.declare(
    TOPIC_OPTION, START_OFFSET_OPTION, OUTPUT_OPTION, *streaming_options(5)
)
def heavy_words(spark: SparkSession, args: Namespace) -> None:
    """Track a topic's most frequent words (heavy hitters) using fixed-size state."""
    sink = words.heavy_hitters_table(spark, args.output)
    _run_streaming_job(args, words.start_heavy_words, _read_messages(spark, args), sink)


@commands.declare(
    VISIT_STREAM_OPTION,
    USERS_TABLE_OPTION,
    AGES_OPTION,
    LENGTH_OPTION,
    OUTPUT_OPTION,
    *streaming_options(60),
)
def live_top_categories(spark: SparkSession, args: Namespace) -> None:
    """Maintain the top categories for an age cohort."""
    visits = _read_visits(spark, args)
    sink = categories.top_categories_table(spark, args.output)
    users_df = open_table(spark, args.users, USERS)
    age_range = AgeRange(*args.ages)
    _run_streaming_job(
        args,
        categories.start_leading_categories,
        visits,
        sink,
        users_df,
        age_range,
        args.length,
    )


@commands.declare(
    VISIT_STREAM_OPTION,
    OUTPUT_OPTION,
    required_option("--mistimed", "folder for visits that aren't on time"),
    *streaming_options(60),
)
def hourly_counts(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly category counts by event time."""
    sink = categories.hourly_counts_table(spark, args.output)
    _run_streaming_job(
        args,
        categories.start_hourly_counts,
        _read_visits(spark, args),
        sink,
        args.mistimed,
    )


@commands.declare(VISIT_STREAM_OPTION, OUTPUT_OPTION, *streaming_options(60))
def close_sessions(spark: SparkSession, args: Namespace) -> None:
    """Emit a summary of each session after thirty minutes of inactivity."""
    _run_streaming_job(
        args, sessions.start_closing_sessions, _read_visits(spark, args), args.output
    )


@commands.declare(VISIT_STREAM_OPTION, OUTPUT_OPTION, *streaming_options(60))
def conversions(spark: SparkSession, args: Namespace) -> None:
    """Join clicks to the orders that follow them within thirty minutes."""
    sink = sessions.conversions_table(spark, args.output)
    _run_streaming_job(
        args, sessions.start_conversions, _read_visits(spark, args), sink
    )


@commands.declare(VISIT_STREAM_OPTION, OUTPUT_OPTION, *streaming_options(60))
def unpaid_orders(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts for orders that aren't paid within thirty minutes."""
    _run_streaming_job(
        args, sessions.start_unpaid_alerts, _read_visits(spark, args), args.output
    )


@commands.declare(VISIT_STREAM_OPTION, OUTPUT_OPTION, *streaming_options(60))
def flood_watch(spark: SparkSession, args: Namespace) -> None:
    """Maintain a block list of users with bot-like click rates."""
    sink = users.block_list_table(spark, args.output)
    _run_streaming_job(args, users.start_flood_watch, _read_visits(spark, args), sink)


@commands.declare(VISIT_STREAM_OPTION, OUTPUT_OPTION, *streaming_options(60))
def last_seen(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of each user's latest action."""
    sink = users.last_seen_table(spark, args.output)
    _run_streaming_job(args, users.start_last_seen, _read_visits(spark, args), sink)


def _run_streaming_job(
    args: Namespace,
    start_job: Callable[..., StreamJob],
    stream: DataFrame,
    *job_args: object,
) -> None:
    """Run a job. End of input is handled in a second run, as a rate-limited source may need several batches to drain."""
    trigger_interval = None if args.catch_up or args.input_ends else args.interval
    settings = StreamSettings(args.checkpoint, trigger_interval, args.state_partitions)
    start_job(stream, settings, *job_args).wait()
    if args.input_ends:
        start_job(stream, replace(settings, input_ends=True), *job_args).wait()


def _read_messages(spark: SparkSession, args: Namespace) -> DataFrame:
    return args.topic.subscribe(spark, args.start, args.checkpoint)


def _read_visits(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_visit_stream(spark, args.visits)
