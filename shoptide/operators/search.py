"""Search-to-click attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from shoptide.operators.ranking import argmax
from shoptide.operators.timeline import with_asof_value
from shoptide.operators.visits import (
    clicked_id,
    filter_valid_sessions,
    normalized_keyword,
)


def attribute_clicks(visits: DataFrame) -> DataFrame:
    """Attribute each click to the latest preceding search in its session, and aggregate by keyword."""
    events = with_asof_value(
        _searches_and_clicks(visits), ["session_id"], "keyword", "credited"
    )
    category = col("category_id")
    row_count = col("count")
    search_event = struct("keyword", lit(None).alias("category_id"))
    click_event = struct(
        when(category.isNotNull(), col("credited")).alias("keyword"), category
    )
    return (
        events.select(inline(array(search_event, click_event)), row_count)
        .filter(col("keyword").isNotNull())
        .groupBy("keyword", "category_id")
        .agg(F.sum(row_count).alias("count"))
        .groupBy("keyword")
        .agg(
            F.sum(when(category.isNull(), row_count)).alias("search_count"),
            zeroifnull(F.sum(when(category.isNotNull(), row_count))).alias(
                "click_count"
            ),
            argmax("category_id", "count").alias("top_category_id"),
        )
    )


def searches_with_next_click(visits: DataFrame) -> DataFrame:
    """Return distinct searches with the ``next_category_id`` clicked in the session, dropping those without one."""
    events = _searches_and_clicks(visits)
    with_next_click = with_asof_value(
        events, ["session_id"], "category_id", "next_category_id", later=True
    )
    return (
        with_next_click.select("session_id", "second", "keyword", "next_category_id")
        .dropna()
        .distinct()
    )


def _searches_and_clicks(visits: DataFrame) -> DataFrame:
    """Count search and click rows by session, second, ``keyword`` and clicked ``category_id``."""
    events = visits.filter(
        (col("search_keyword") != "") | (col("click_category_id") != 0)
    )
    event_cols = [
        normalized_keyword().alias("keyword"),
        clicked_id().alias("category_id"),
    ]
    return (
        filter_valid_sessions(events)
        .groupBy("session_id", "second", *event_cols)
        .count()
    )
