"""Streaming text jobs, run by replaying historical lines and messages."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.functions.text import STOP_TOKENS
from shoptide.plans import sql_terms as sql
from shoptide.sources.tables import load_table
from shoptide.streaming import words
from shoptide.streaming.archive import read_line_archive, start_line_archive
from shoptide.streaming.replay import replay
from shoptide.workspace import run_folder

_LINE_WORDS = (
    f"(SELECT received_at, unnest({sql.words('line_text')}) AS word FROM text_lines)"
)
_MESSAGE_WORDS = (
    f"(SELECT received_at, unnest({sql.words('msg_value')}) AS word FROM text_messages)"
)


def stream_batch_word_count(
    spark: SparkSession, data_dir: str, interval_seconds: int = 5
) -> DataFrame:
    """Count words in the line stream per tumbling window (five seconds by default)."""
    run_dir = run_folder(spark, "interval_word_counts")
    lines = load_table(spark, data_dir, "text_lines")
    replay(
        lines,
        run_dir,
        words.start_interval_counts,
        f"{run_dir}/counts",
        interval_seconds,
    )
    return words.read_interval_counts(spark, f"{run_dir}/counts")


STREAM_BATCH_WORD_COUNT_SQL = f"""
    SELECT {sql.arrival_interval(5)} AS batch_start, word, count(*) AS word_count
    FROM {_LINE_WORDS} GROUP BY ALL"""


def stream_running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over the text topic's message values."""
    run_dir = run_folder(spark, "running_word_counts")
    table = words.running_counts_table(spark, f"{run_dir}/counts")
    replay(
        _load_text_messages(spark, data_dir),
        run_dir,
        words.start_running_counts,
        table,
        "msg_value",
    )
    return table.read()


STREAM_RUNNING_WORD_COUNT_SQL = (
    f"SELECT word, count(*) AS word_count FROM {_MESSAGE_WORDS} GROUP BY word"
)


def stream_filtered_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running word counts over the line stream, excluding standalone punctuation tokens."""
    run_dir = run_folder(spark, "filtered_word_counts")
    table = words.running_counts_table(spark, f"{run_dir}/counts")
    lines = load_table(spark, data_dir, "text_lines")
    replay(lines, run_dir, words.start_running_counts, table, "line_text", STOP_TOKENS)
    return table.read()


STREAM_FILTERED_WORD_COUNT_SQL = f"""
    SELECT word, count(*) AS word_count FROM {_LINE_WORDS} WHERE word NOT IN {sql.STOP_TOKENS} GROUP BY word"""


def stream_trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text topic's top 10 words per five-minute window, by count increase over the previous window."""
    run_dir = run_folder(spark, "trending_words")
    replay(
        _load_text_messages(spark, data_dir),
        run_dir,
        words.start_trending_words,
        f"{run_dir}/trends",
    )
    return words.read_trends(spark, f"{run_dir}/trends")


STREAM_TRENDING_WORDS_SQL = f"""
    WITH counts AS (
        SELECT {sql.arrival_interval(300)} AS window_start, word, count(*) AS word_count
        FROM {_MESSAGE_WORDS} WHERE word <> '' AND word NOT IN {sql.STOP_TOKENS} GROUP BY ALL
    ), compared AS (
        SELECT c.*, coalesce(p.word_count, 0) AS previous_count
        FROM counts c LEFT JOIN counts p
        ON p.word = c.word AND p.window_start = c.window_start - INTERVAL 5 MINUTE
    )
    SELECT window_start,
           row_number() OVER (PARTITION BY window_start ORDER BY previous_count - word_count, word)::INTEGER
               AS word_rank,
           word, word_count, previous_count
    FROM compared WHERE word_count > previous_count QUALIFY word_rank <= 10"""


def stream_approx_heavy_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the text topic's heavy hitters (words with at least 0.1% frequency) using bounded state."""
    run_dir = run_folder(spark, "heavy_words")
    table = words.heavy_hitters_table(spark, f"{run_dir}/words")
    replay(
        _load_text_messages(spark, data_dir), run_dir, words.start_heavy_words, table
    )
    return table.read()


def stream_line_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest text files as they arrive, writing each line to a table exactly once."""
    run_dir = run_folder(spark, "line_archive")
    replay(
        load_table(spark, data_dir, "text_lines"),
        run_dir,
        start_line_archive,
        f"{run_dir}/archive",
        as_text=True,
    )
    return read_line_archive(spark, f"{run_dir}/archive").select("line_text")


STREAM_LINE_ARCHIVE_SQL = r"""
    SELECT unnest(regexp_split_to_array(line_text || chr(10), '\r\n|\r|\n')[:-2]) AS line_text FROM text_lines"""


def _load_text_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "text_messages").select(
        "received_at", "msg_value"
    )
