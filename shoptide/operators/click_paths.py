"""Sequential pattern mining over the categories clicked in each session.

A session's individual clicks are never collected into a list. It contains ``a>b`` if its first click on ``a``
precedes its last on ``b``, and ``a>b>c`` if a click on ``b`` falls between its first on ``a`` and its last on ``c``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    struct,
)

from shoptide.operators.baskets import support_threshold
from shoptide.operators.skew import (
    explode_keeping_array,
    lookup_join,
    materialize_measured,
    salted_join,
)
from shoptide.operators.timeline import with_asof_value
from shoptide.operators.visits import filter_clicks, filter_valid_sessions
from shoptide.workspace import materialize


def frequent_paths(
    visits: DataFrame, min_sessions: int = 3, min_share: float = 0.005
) -> DataFrame:
    """Return the category sequences of length two and three that meet the minimum support."""
    session_clicks = filter_valid_sessions(filter_clicks(visits)).select(
        "session_id", "category_id", "second"
    )
    spans = materialize(
        session_clicks.groupBy("session_id", "category_id").agg(
            F.min("second").alias("first"), F.max("second").alias("last")
        )
    )
    threshold = support_threshold(
        spans.select("session_id").distinct().count(), min_sessions, min_share
    )

    def count_frequent(occurrences: DataFrame, *path_columns: str) -> DataFrame:
        counts = occurrences.groupBy(*path_columns).agg(
            count("*").alias("session_count")
        )
        return counts.filter(col("session_count") >= threshold)

    categories, size_bytes = materialize_measured(
        count_frequent(spans, "category_id").select("category_id")
    )
    starts = _path_starts(
        lookup_join(spans, categories, ["category_id"], "left_semi", size_bytes)
    )
    pairs, size_bytes = materialize_measured(
        count_frequent(_two_step_paths(starts, col("spans")), "a", "b")
    )

    successors = pairs.groupBy("a").agg(collect_list("b").alias("followers"))
    successor_spans = F.filter(
        "spans", lambda span: array_contains("followers", span["category_id"])
    )
    session_pairs = materialize(
        _two_step_paths(
            lookup_join(starts, successors, ["a"], lookup_bytes=size_bytes),
            successor_spans,
        )
    )
    triples = count_frequent(
        _three_step_paths(session_pairs, session_clicks), "a", "b", "c"
    )
    return _format_paths(pairs, "a", "b").union(_format_paths(triples, "a", "b", "c"))


def _path_starts(spans: DataFrame) -> DataFrame:
    """Attach all of a session's ``spans`` to each of its categories ``a``. Large sessions are split across tasks."""
    session_spans = spans.groupBy("session_id").agg(
        collect_list(struct("category_id", "first", "last")).alias("spans")
    )
    return explode_keeping_array(
        materialize(session_spans), "session_id", "spans", "a", "a_first", "a_last"
    )


def _two_step_paths(starts: DataFrame, end_spans: Column) -> DataFrame:
    """Return each session's ``a>b`` sequences where ``b`` is in ``end_spans``."""
    pairs = starts.select(
        "session_id", "a", "a_first", inline(end_spans).alias("b", "b_first", "b_last")
    )
    return pairs.filter(col("a_first") < col("b_last"))


def _three_step_paths(pairs: DataFrame, session_clicks: DataFrame) -> DataFrame:
    """Return each session's ``a>b>c`` sequences by extending ``a>b`` from its earliest ``completed`` time."""
    ends_on_first_click = col("b_first") > col("a_first")
    first_click_pairs = pairs.filter(ends_on_first_click).select(
        "session_id", "a", "b", col("b_first").alias("completed")
    )
    prefixes = first_click_pairs.union(
        _paths_completed_on_revisit(pairs.filter(~ends_on_first_click), session_clicks)
    )
    suffixes = pairs.select("session_id", "a", "b", "b_last").toDF(
        "session_id", "b", "c", "c_last"
    )
    return salted_join(suffixes, prefixes, ["session_id", "b"], "c").filter(
        col("completed") < col("c_last")
    )


def _paths_completed_on_revisit(
    pairs: DataFrame, session_clicks: DataFrame
) -> DataFrame:
    """Find the next click on ``b`` after the first click on ``a``, for sessions that had already clicked ``b``."""
    join_keys = ["session_id", "b"]
    b_clicks = lookup_join(
        session_clicks.toDF(*join_keys, "second"),
        pairs.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    starts = pairs.select(*join_keys, col("a_first").alias("second"), "a")
    timeline = starts.unionByName(
        b_clicks.distinct().withColumn("click", col("second")), allowMissingColumns=True
    )
    with_next_click = with_asof_value(
        materialize(timeline), join_keys, "click", "completed", later=True
    )
    return with_next_click.filter(col("a").isNotNull()).select(
        "session_id", "a", "b", "completed"
    )


def _format_paths(counts: DataFrame, *path_columns: str) -> DataFrame:
    return counts.select(
        concat_ws(">", *path_columns).alias("category_path"),
        lit(len(path_columns)).alias("path_length"),
        "session_count",
    )
