"""Search query classification: predict the category clicked after a search.

Each query term casts weighted votes for the categories that followed it in training. The model is a distributed
table of these votes rather than a single term-by-category matrix, so it scales with the vocabulary.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_remove,
    array_union,
    avg,
    coalesce,
    col,
    explode,
    split,
)

from shoptide.operators.blocks import top_vote_sums
from shoptide.operators.ranking import argmax
from shoptide.operators.skew import lookup_join, materialize_measured
from shoptide.sinks.tables import write_table

# The empty term is added to every example, so its votes identify the majority class, the fallback for unseen queries.
_FALLBACK_TERM = ""
_PREDICTION_COLUMN = "predicted_category_id"


def train(examples: DataFrame, model_path: str) -> DataFrame:
    """Train on ``keyword`` and ``next_category_id``, write the vote table, and return it as read from storage.

    A term votes for every category it was observed with. The weight is the fraction of the term's examples in that
    category, smoothed to down-weight rare terms.
    """
    occurrences = examples.withColumn(
        "term", explode(array_append(_terms(), _FALLBACK_TERM))
    )
    counts = occurrences.groupBy(
        "term", col("next_category_id").alias("category_id")
    ).count()
    vote = col("count") / (F.sum("count").over(Window.partitionBy("term")) + 1)
    return write_table(
        counts.select("term", "category_id", vote.alias("vote")), model_path
    )


def route(searches: DataFrame, votes: DataFrame) -> DataFrame:
    """Add ``predicted_category_id`` to searches. Each distinct ``keyword`` is scored once."""
    terms = searches.select("keyword").distinct().withColumn("term", explode(_terms()))
    top_categories = top_vote_sums(
        terms, votes.select("term", "category_id", "vote").dropna(), 1
    )
    predictions, prediction_bytes = materialize_measured(
        top_categories.groupBy("keyword").agg(
            F.min("category_id").alias(_PREDICTION_COLUMN)
        )
    )
    fallback_category = (
        votes.filter(col("term") == _FALLBACK_TERM)
        .agg(argmax("category_id", "vote"))
        .scalar()
    )
    routed = lookup_join(searches, predictions, ["keyword"], "left", prediction_bytes)
    return routed.withColumn(
        _PREDICTION_COLUMN, coalesce(_PREDICTION_COLUMN, fallback_category)
    )


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of searches whose predicted category matches the category clicked next."""
    is_correct = col("predicted_category_id").eqNullSafe(col("next_category_id"))
    return predictions.agg(avg(is_correct.cast("double"))).first()[0]


def _terms() -> Column:
    """Return the distinct tokens of ``keyword``, plus the full query as an additional term."""
    return array_remove(
        array_union(split("keyword", r"[\s\p{Z}\p{P}|=]+"), array("keyword")),
        _FALLBACK_TERM,
    )
