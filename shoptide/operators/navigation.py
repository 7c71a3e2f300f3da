"""Clickstream analysis of page and product transitions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    nullif,
)

from shoptide.operators.graphs import AdjacencyList, hop_distances, pagerank
from shoptide.operators.timeline import with_next_value
from shoptide.operators.visits import filter_clicks, has_list_id, filter_valid_sessions
from shoptide.workspace import materialize


def page_transition_edges(visits: DataFrame) -> DataFrame:
    """Count transitions from ``source`` to ``target`` page as ``weight``. A null target marks the end of a session."""
    return _moves(_page_views(visits), "page_id")


def product_transition_edges(visits: DataFrame) -> DataFrame:
    """Count click transitions from ``source`` to ``target`` product as ``weight``.

    The target is null when the session ends or the next click is on the same product.
    """
    transitions = _moves(
        filter_valid_sessions(filter_clicks(visits, "product")), "product_id"
    )
    return transitions.withColumn("target", nullif("target", "source"))


def transition_rates(visits: DataFrame) -> DataFrame:
    """Return each page transition's count and its share of all views of the source page.

    The window runs on aggregated transitions, so a partition has at most one row per page regardless of traffic.
    """
    source_views = F.sum("weight").over(Window.partitionBy("source"))
    rates = page_transition_edges(visits).select(
        col("source").alias("from_page"),
        col("target").alias("to_page"),
        col("weight").alias("move_count"),
        (col("weight") / source_views).alias("move_rate"),
    )
    return rates.filter(col("to_page").isNotNull())


def click_depths(visits: DataFrame) -> DataFrame:
    """Return each page's shortest path length from the most viewed page, or null if it is unreachable."""
    transitions = materialize(page_transition_edges(visits))
    pages = transitions.groupBy(col("source").alias("node")).agg(
        F.sum("weight").alias("steps")
    )
    top_page = pages.orderBy(desc("steps"), "node").limit(1)
    return pages.join(hop_distances(transitions, top_page), "node", "left").select(
        col("node").alias("page_id"), "depth"
    )


def payment_probabilities(visits: DataFrame, max_steps: int = 10) -> DataFrame:
    """Estimate each page's probability of payment within ``max_steps``, using a Markov chain of observed transitions."""
    page_views = (
        _page_views(visits)
        .groupBy("session_id", "second", "page_id")
        .agg(bool_or(has_list_id("pay_category_ids")).alias("paid"))
    )
    # Probabilities propagate backwards, so the edges are reversed. A view with no next page becomes a self-loop.
    reversed_source = coalesce("next_page", "page_id").alias("source")
    adjacency = AdjacencyList(
        with_next_value(page_views, "session_id", "page_id", "next_page")
        .groupBy(reversed_source, col("page_id").alias("target"))
        .agg(
            count("*").alias("steps"),
            count_if("paid").alias("paid"),
            count_if(~col("paid") & col("next_page").isNotNull()).alias("moved_on"),
        )
    )
    step_count = F.sum("steps").alias("step_count")
    probability = F.sum(col("paid") + col("moved_on") * col("probability")) / F.sum(
        "steps"
    )
    pages = adjacency.table.groupBy(col("target").alias("node")).agg(
        step_count, lit(0.0).alias("probability")
    )
    for _ in range(max_steps):
        pages = adjacency.send(pages).agg(step_count, probability.alias("probability"))
    return pages.withColumnRenamed("node", "page_id")


def product_scores(visits: DataFrame, damping: float = 0.85) -> DataFrame:
    """Score products by PageRank on the product transition graph."""
    return pagerank(product_transition_edges(visits), damping).withColumnRenamed(
        "node", "product_id"
    )


def _page_views(visits: DataFrame) -> DataFrame:
    return filter_valid_sessions(visits.filter(col("page_id").isNotNull()))


def _moves(actions: DataFrame, node_column: str) -> DataFrame:
    """Count transitions between a session's consecutive events, deduplicated and ordered by time and ``node_column``."""
    events = actions.select(
        "session_id", "second", col(node_column).alias("source")
    ).distinct()
    transitions = with_next_value(events, "session_id", "source", "target")
    return transitions.groupBy("source", "target").agg(count("*").alias("weight"))
