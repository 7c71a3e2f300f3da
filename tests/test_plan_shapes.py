"""Test physical plan properties that affect performance on a large cluster."""

import pytest

from shoptide.plans import categories, orders, users, visit_log
from shoptide.plans.catalog import discover_reports
from shoptide.session import session_settings
from tests.support import get_query_plan

EXPECTED_SHUFFLE_COUNTS = {
    "explode_id_list": 0,
    "parse_timestamps": 0,
    "extract_packed_fields": 0,
    "encode_orders": 0,
    "drop_stop_tokens": 0,
    "word_count": 1,
    "category_metrics": 1,
    "session_summary": 1,
    "order_reconciliation": 1,
    "approx_category_reach": 1,
    "approx_price_quantiles": 1,
}


@pytest.mark.parametrize("name", EXPECTED_SHUFFLE_COUNTS)
def test_plan_has_expected_shuffle_count_and_no_expensive_operators(
    spark, small_tables, name
):
    plan = get_query_plan(discover_reports()[name](spark, small_tables))
    assert plan.count("- Exchange ") == EXPECTED_SHUFFLE_COUNTS[name]
    assert not any(
        node in plan
        for node in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition")
    )


def test_category_metrics_uses_single_scan_with_pushdown_and_column_pruning(
    spark, small_tables
):
    plan = get_query_plan(categories.category_metrics(spark, small_tables), "formatted")
    assert plan.count("user_visits.parquet") == 1
    assert (
        "GreaterThanOrEqual(visit_date,2017-10-15)" in plan
        and "LessThanOrEqual(visit_date,2017-10-18)" in plan
    )
    assert "session_id" not in plan and "search_keyword" not in plan


def test_age_filter_is_pushed_down(spark, small_tables):
    plan = get_query_plan(users.users_in_age_range(spark, small_tables), "formatted")
    assert "GreaterThanOrEqual(age,20)" in plan and "LessThanOrEqual(age,40)" in plan


def test_message_json_is_parsed_once(spark, small_tables):
    assert (
        get_query_plan(orders.turnover_hourly_rollup(spark, small_tables)).count(
            "from_json("
        )
        == 1
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, small_tables):
    plan = get_query_plan(categories.top_products_by_city(spark, small_tables))
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_click_filter_is_pushed_down(spark, small_tables):
    assert "Not(EqualTo(click_category_id,0))" in get_query_plan(
        visit_log.click_actions(spark, small_tables), "formatted"
    )


def test_word_count_does_not_shuffle_raw_text(spark, large_tables):
    assert (
        get_query_plan(discover_reports()["word_count"](spark, large_tables)).count(
            "- Exchange "
        )
        == 1
    )


def test_category_signature_bands_compile_without_codegen_fallback(spark, small_tables):
    with session_settings(spark, {"spark.sql.codegen.fallback": "false"}):
        assert discover_reports()["approx_similar_categories"](
            spark, small_tables
        ).collect()
