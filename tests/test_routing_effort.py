"""Test memory usage and blockwise scoring when routing many distinct searches."""

from shoptide.models import search_routing
from shoptide.operators import blocks
from shoptide.session import session_settings
from tests.effort import measured
from tests.support import collect_sorted_rows


def test_routing_many_searches_keeps_task_memory_bounded(spark, tmp_path):
    examples = spark.range(601).selectExpr(
        "'tea' AS keyword", "least(id, 599) AS next_category_id"
    )
    votes = search_routing.train(examples, f"{tmp_path}/model")
    searches = spark.range(10_000).selectExpr("concat('tea ', id) AS keyword")
    with measured(spark, tmp_path) as metrics:
        prediction_counts = collect_sorted_rows(
            search_routing.route(searches, votes)
            .groupBy("predicted_category_id")
            .count()
        )
    assert prediction_counts == [(599, 10_000)]
    assert 0 < metrics.peak_task_bytes < 256 << 20


def test_top_vote_sums_preserves_ties_and_exclusions_across_blocks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "_SUMS_PER_BLOCK", 6)
    owner_keys = spark.sql(
        "FROM VALUES ('a', 1), ('a', 2), ('b', 1), ('b', 3), ('c', 3), ('d', 9) AS t(owner, key)"
    )
    votes = spark.sql(
        """FROM VALUES (1, 10, 3d), (1, 20, 2d), (1, 30, 1d), (2, 30, 2d), (3, 10, double('-inf'))
        AS t(key, item, weight)"""
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        assert collect_sorted_rows(blocks.top_vote_sums(owner_keys, votes, 1)) == [
            ("a", 10, 3),
            ("a", 30, 3),
            ("b", 20, 2),
        ]
