"""Test memory usage when generating recommendations for many users."""

from shoptide.models.recommendations import Recommender
from shoptide.session import session_settings
from tests.effort import measured
from tests.support import collect_sorted_rows


def test_only_top_candidates_are_merged_and_ranked(spark, tmp_path):
    heavy_user = spark.range(600).selectExpr(
        "-1L AS user_id", "id AS category_id", "id AS first"
    )
    single_category_users = spark.range(10_000).selectExpr("id", "0L", "0L")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}), measured(
        spark, tmp_path
    ) as metrics:
        recommendations = Recommender(
            heavy_user.union(single_category_users)
        ).by_affinity()
        counts = collect_sorted_rows(
            recommendations.groupBy("recommendation_rank", "category_id").count()
        )
    assert counts == [(rank, rank, 10_000) for rank in range(1, 11)]
    assert 0 < metrics.peak_task_bytes < 384 << 20
