"""Batch tokenization and word count queries."""

from pyspark.sql import DataFrame, SparkSession

from shoptide.operators.words import (
    count_words,
    tokenize,
    tokenize_with_positions,
    remove_stop_tokens,
)
from shoptide.plans import sql_terms as sql
from shoptide.sources.tables import load_with_inferred_schema, load_table


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line into words, keeping their positions."""
    return tokenize_with_positions(
        load_table(spark, data_dir, "text_lines"), "line_text", "line_id"
    )


TOKENIZE_LINES_SQL = f"""
    SELECT line_id, generate_subscripts(words, 1)::INTEGER AS word_position, unnest(words) AS word
    FROM (SELECT line_id, {sql.words("line_text")} AS words FROM text_lines)"""


def drop_stop_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each line and drop standalone punctuation tokens."""
    return remove_stop_tokens(tokenize_lines(spark, data_dir))


DROP_STOP_TOKENS_SQL = (
    f"SELECT * FROM ({TOKENIZE_LINES_SQL}) WHERE word NOT IN {sql.STOP_TOKENS}"
)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words across all documents, using the same tokenization as the streaming counts."""
    return count_words(
        tokenize(load_with_inferred_schema(spark, data_dir, "documents"), "text")
    )


WORD_COUNT_SQL = f"""
    SELECT word, count(*) AS word_count
    FROM (SELECT unnest({sql.words("text")}) AS word FROM documents) GROUP BY word"""
