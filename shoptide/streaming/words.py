"""Word counts over streams of lines or messages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    sort_array,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
    zeroifnull,
)

from shoptide.functions.text import STOP_TOKENS
from shoptide.functions.times import SECONDS_PER_MINUTE, floor_to, format_time
from shoptide.operators.ranking import top_n, top_n_per_group
from shoptide.operators.words import count_words, tokenize, remove_stop_tokens
from shoptide.sinks.console import print_rows
from shoptide.sinks.live_table import LiveTable
from shoptide.sinks.tables import replace_partition
from shoptide.sources.tables import read_table
from shoptide.streaming.runtime import (
    BatchState,
    StreamJob,
    StreamSettings,
    cached,
    start_foreach_batch,
    with_closing_watermark,
    with_end_signal,
)

_COUNTS_SCHEMA = "word string, word_count bigint"
_INTERVAL_COUNTS_SCHEMA = f"batch_start timestamp, {_COUNTS_SCHEMA}"
_TRENDS_SCHEMA = (
    f"window_start timestamp, word_rank int, {_COUNTS_SCHEMA}, previous_count bigint"
)
_COUNTERS_PER_REPORTED_WORD = 4


def running_counts_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of running counts per word."""
    return LiveTable(spark, path, _COUNTS_SCHEMA, key=["word"])


def heavy_hitters_table(spark: SparkSession, path: str) -> LiveTable:
    """Open the table of frequent words and their estimated counts."""
    return LiveTable(
        spark,
        path,
        "word string, count_estimate bigint, total_words bigint",
        key=["word"],
    )


def read_interval_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read the word counts for all closed intervals."""
    return read_table(spark, path, _INTERVAL_COUNTS_SCHEMA)


def read_trends(spark: SparkSession, path: str) -> DataFrame:
    """Read the trending words for all closed windows."""
    return read_table(spark, path, _TRENDS_SCHEMA)


def start_interval_counts(
    lines: DataFrame, settings: StreamSettings, output: str, interval_seconds: int = 5
) -> StreamJob:
    """Count the words in ``line_text`` per arrival-time interval and print each interval's top ten.

    An interval is written once, when a line from a later interval arrives or the input ends. Until then its lines are
    buffered in the checkpoint; no other state is kept. Lines older than the open interval count toward that interval.
    """
    state = BatchState(
        lines.sparkSession,
        settings,
        "open_interval",
        "start bigint, line_text string, waited boolean",
    )
    start = floor_to(unix_seconds("received_at"), interval_seconds).alias("start")
    bucketed = with_end_signal(lines, settings, "received_at").select(
        start, "line_text", lit(False).alias("waited")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(state.added_to(batch, batch_id)) as pending:
            prev_start, open_start = pending.agg(
                F.max(when(col("waited"), col("start"))), F.max("start")
            ).first()
            clamped = pending.withColumn("start", greatest("start", lit(prev_start)))
            closed = clamped.filter(col("start") < open_start).withColumn(
                "batch_start", timestamp_seconds("start")
            )
            counts = count_words(
                tokenize(closed, "line_text", "batch_start"), "batch_start"
            )
            written_counts = replace_partition(counts, output, "batch_id", batch_id)
            state.leave(
                clamped.filter(col("start") == open_start).withColumn(
                    "waited", lit(True)
                ),
                batch_id,
            )
        _print_intervals(written_counts)

    return start_foreach_batch(
        bucketed, settings, "closed_intervals", process_batch, outputs=[output]
    )


def start_running_counts(
    texts: DataFrame,
    settings: StreamSettings,
    output: LiveTable,
    text_column: str,
    stop_tokens: Sequence[str] = (),
) -> StreamJob:
    """Maintain running word counts. Each batch upserts only the counts that changed."""

    def publish(updated_counts: DataFrame, batch_id: int) -> None:
        with cached(updated_counts):
            output.upsert(updated_counts)
            print_rows(updated_counts, f"Running word counts after batch {batch_id}")

    counts = count_words(remove_stop_tokens(tokenize(texts, text_column), stop_tokens))
    return start_foreach_batch(
        counts,
        settings,
        "running_counts",
        publish,
        "update",
        large_state=True,
        outputs=[output.path],
    )


def start_trending_words(
    messages: DataFrame,
    settings: StreamSettings,
    output: str,
    window_seconds: int = 5 * SECONDS_PER_MINUTE,
    length: int = 10,
    disorder_seconds: int = 60,
) -> StreamJob:
    """For each closed window, write the words whose counts increased most over the previous window.

    Words are counted separately in each half of a double-length sliding window, so every finalized row already
    includes the previous window's count and no older state is needed.
    """
    watermarked = with_closing_watermark(
        messages, settings, "received_at", disorder_seconds
    )
    tokens = remove_stop_tokens(
        tokenize(watermarked, "msg_value", "received_at"), ("", *STOP_TOKENS)
    )
    sliding_window = window(
        "received_at", f"{2 * window_seconds} seconds", f"{window_seconds} seconds"
    )
    second_half_start = timestamp_seconds(unix_seconds("window.start") + window_seconds)
    in_second_half = col("received_at") >= second_half_start
    counts = (
        tokens.withColumn("window", sliding_window)
        .groupBy("window", "word")
        .agg(
            count_if(in_second_half).alias("word_count"),
            count_if(~in_second_half).alias("previous_count"),
        )
        .select(
            second_half_start.alias("window_start"),
            "word",
            "word_count",
            "previous_count",
        )
    )
    delta = col("word_count") - col("previous_count")

    def publish(batch: DataFrame, batch_id: int) -> None:
        top_words = top_n_per_group(
            batch, ["window_start"], [delta.desc(), "word"], length, "word_rank"
        )
        replace_partition(top_words, output, "batch_id", batch_id)

    return start_foreach_batch(
        counts.filter(delta > 0),
        settings,
        "trends",
        publish,
        large_state=True,
        outputs=[output],
    )


def start_heavy_words(
    messages: DataFrame, settings: StreamSettings, output: LiveTable, one_in: int = 1000
) -> StreamJob:
    """Track words with a relative frequency of at least ``1 / one_in``, using a fixed number of counters.

    Each batch's exact counts are merged into a Misra-Gries summary (Agarwal et al., 2012). Estimates never
    overcount, and undercount by less than a quarter of the reporting threshold.
    """
    num_counters = _COUNTERS_PER_REPORTED_WORD * one_in
    state = BatchState(messages.sparkSession, settings, "summary", _COUNTS_SCHEMA)

    def merge(tokens: DataFrame, batch_id: int) -> None:
        # Count every token under a null sentinel key as well, so the summary tracks the exact total.
        counts = tokens.select(
            explode(array("word", lit(None))).alias("word"), lit(1).alias("word_count")
        )
        summary = state.leave(
            _prune_counters(state.added_to(counts, batch_id), num_counters), batch_id
        )

        total = summary.filter(col("word").isNull()).select("word_count").scalar()
        estimates = summary.select(
            "word",
            col("word_count").alias("count_estimate"),
            total.alias("total_words"),
        )
        upper_bound = col("count_estimate") + col("total_words") / (num_counters + 1)
        output.replace(
            estimates.dropna().filter(upper_bound * one_in >= col("total_words"))
        )

    return start_foreach_batch(
        tokenize(messages, "msg_value"),
        settings,
        "heavy_words",
        merge,
        outputs=[output.path],
    )


def _print_intervals(counts: DataFrame, length: int = 10) -> None:
    """Print one line per interval in the batch, listing its most frequent words."""
    top_words = top_n_per_group(
        counts, ["batch_start"], [desc("word_count"), "word"], length, "place"
    )
    pair = struct(
        "place",
        concat(lit("("), concat_ws(",", "word", "word_count"), lit(")")).alias("text"),
    )
    report = top_words.groupBy("batch_start").agg(
        sort_array(collect_list(pair))["text"].alias("pairs")
    )
    for start, pairs in sorted(
        report.select(
            format_time(col("batch_start")), array_join("pairs", " ")
        ).collect()
    ):
        print(f"Word counts from {start}: {pairs}")


def _prune_counters(counts: DataFrame, num_counters: int) -> DataFrame:
    """Keep the total and the top word counts, subtracting the largest evicted count from each word count.

    The unpartitioned window runs only over the top-ranked rows.
    """
    merged = counts.groupBy("word").agg(F.sum("word_count").alias("word_count"))
    top_counts = top_n(merged, [desc("word_count"), "word"], num_counters + 2, "place")
    max_evicted = F.max(when(col("place") == num_counters + 2, col("word_count"))).over(
        Window.partitionBy()
    )
    decrement = zeroifnull(when(col("word").isNotNull(), max_evicted))
    adjusted_counts = top_counts.select(
        "word", (col("word_count") - decrement).alias("word_count")
    )
    return adjusted_counts.filter(col("word_count") > 0)
