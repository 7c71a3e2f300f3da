"""Tokenization and word counts for batch and streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, posexplode

from shoptide.functions.text import STOP_TOKENS, words


def tokenize(texts: DataFrame, text_column: str, *keep_columns: str) -> DataFrame:
    """Split the text column into one row per ``word`` occurrence."""
    return texts.select(*keep_columns, explode(words(col(text_column))).alias("word"))


def tokenize_with_positions(
    texts: DataFrame, text_column: str, *keep_columns: str
) -> DataFrame:
    """Split the text column into one row per ``word`` occurrence, with its 1-based ``word_position``."""
    tokens = texts.select(
        *keep_columns,
        posexplode(words(col(text_column))).alias("word_position", "word")
    )
    return tokens.withColumn("word_position", col("word_position") + 1)


def remove_stop_tokens(
    tokens: DataFrame, stop_tokens: Sequence[str] = STOP_TOKENS
) -> DataFrame:
    """Filter out stop tokens by exact match. The list is inlined in the query plan, so no shuffle is needed."""
    return tokens.filter(~col("word").isin(*stop_tokens)) if stop_tokens else tokens


def count_words(tokens: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Count the occurrences of each word, optionally grouped by ``group_columns``."""
    return tokens.groupBy(*group_columns, "word").agg(count("*").alias("word_count"))
