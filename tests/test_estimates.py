"""Tests comparing approximate aggregates and samples with exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations
from collections import Counter

import pytest

from shoptide.operators import audiences, sessions
from shoptide.plans import sql_terms as sql
from shoptide.plans.audiences import (
    approx_category_reach,
    approx_rolling_active_users,
    approx_similar_categories,
)
from shoptide.plans.orders import approx_price_quantiles
from shoptide.plans.word_streams import (
    STREAM_RUNNING_WORD_COUNT_SQL,
    stream_approx_heavy_words,
)
from tests.support import (
    connect_duckdb,
    make_dataframe,
    collect_sorted_rows,
    make_action,
)


def fetch_exact_rows(data_dir, query):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(query).fetchall()


def assert_close_counts(estimates_and_counts):
    errors = [
        (abs(estimate - count), count) for estimate, count in estimates_and_counts
    ]
    assert all(error <= max(5, 0.2 * count) for error, count in errors)
    assert sum(error > max(2, 0.05 * count) for error, count in errors) <= 0.02 * len(
        errors
    )


def test_reach_is_close_to_exact(spark, large_tables):
    query = f"""
        SELECT category_id, kind, count(DISTINCT user_id), count(DISTINCT {sql.SESSION})
        FROM {sql.interactions("user_visits")} GROUP BY ALL ORDER BY ALL"""
    counts = fetch_exact_rows(large_tables, query)
    estimates = collect_sorted_rows(approx_category_reach(spark, large_tables))
    assert [row[:2] for row in estimates] == [row[:2] for row in counts]
    assert_close_counts(
        (estimate[n], count[n])
        for estimate, count in zip(estimates, counts)
        for n in (2, 3)
    )


def test_reach_is_zero_for_anonymous_users_without_sessions(spark):
    visits = make_dataframe(
        spark,
        "user_visits",
        [make_action(0, session, None, pay="0") for session in (None, "", "null")],
    )
    assert collect_sorted_rows(audiences.estimate_category_reach(visits)) == [
        (0, "pay", 0, 0)
    ]


def test_active_users_are_close_to_exact(spark, large_tables):
    query = f"""
        WITH active AS (SELECT DISTINCT log_date, user_id FROM {sql.VALID_DATE_VISITS} WHERE user_id IS NOT NULL)
        SELECT end_date, span, count(DISTINCT user_id)
        FROM (SELECT DISTINCT log_date AS end_date, unnest([1, 4, 7]) AS span FROM active)
        JOIN active ON log_date > end_date - span AND log_date <= end_date GROUP BY ALL ORDER BY ALL"""
    counts = fetch_exact_rows(large_tables, query)
    estimates = collect_sorted_rows(approx_rolling_active_users(spark, large_tables))
    assert [row[:2] for row in estimates] == [row[:2] for row in counts]
    assert_close_counts(
        (estimate[2], count[2]) for estimate, count in zip(estimates, counts)
    )


def test_active_users_skip_dates_without_known_users(spark):
    date_user_pairs = [
        ("2017-10-01", 1),
        ("2017-10-02", None),
        ("2017-10-03 ", 3),
        ("2017-10-04", 2),
        ("2017-10-05", 2),
    ]
    visits = make_dataframe(
        spark,
        "user_visits",
        [make_action(user=user, visit_date=day) for day, user in date_user_pairs],
    )
    estimates = audiences.estimate_active_users(
        audiences.daily_user_sketches(visits), [4]
    )
    assert [(day.day, users) for day, _, users in collect_sorted_rows(estimates)] == [
        (1, 1),
        (4, 2),
        (5, 1),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_similar_categories_include_high_and_exclude_low_jaccard_pairs(
    spark, data_root, scale
):
    query = """
        WITH audience AS (
            SELECT click_category_id AS id, user_id, count(*) OVER (PARTITION BY click_category_id) AS size
            FROM user_visits WHERE click_category_id <> 0 AND user_id IS NOT NULL GROUP BY 1, 2
        )
        SELECT (a.id, b.id), count(*) / (a.size + b.size - count(*))
        FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.id < b.id
        GROUP BY a.id, b.id, a.size, b.size"""
    exact_jaccard = dict(fetch_exact_rows(f"{data_root}/{scale}", query))
    estimates = {
        (a, b): estimate
        for a, b, estimate in collect_sorted_rows(
            approx_similar_categories(spark, f"{data_root}/{scale}")
        )
    }
    similar_pairs = {
        pair for pair, similarity in exact_jaccard.items() if similarity >= 0.2
    }
    assert similar_pairs and len(similar_pairs - set(estimates)) <= 0.01 * len(
        similar_pairs
    )
    assert all(
        exact_jaccard[pair] >= 0.1 and abs(exact_jaccard[pair] - estimate) <= 0.05
        for pair, estimate in estimates.items()
    )


def test_similar_categories_ignore_duplicates_anonymous_users_and_non_clicks(spark):
    users_by_category = {
        -1: [1, 1, 1, 2],
        2**40: [1, 2, 3, 4],
        5: [None, 9],
        6: [None],
        0: [1, 2],
        7: [1, *range(20, 40)],
    }
    rows = [
        make_action(user=user, click=category)
        for category, users in users_by_category.items()
        for user in users
    ]
    assert collect_sorted_rows(
        audiences.find_similar_categories(make_dataframe(spark, "user_visits", rows))
    ) == [(-1, 2**40, 0.5)]


def test_all_pairs_are_found_for_identical_audiences_and_large_lsh_buckets(spark):
    identical_audience_rows = [
        make_action(user=1, click=category) for category in range(1, 201)
    ]
    similar_audience_rows = [
        make_action(user=user, click=category)
        for category in range(1001, 1301)
        for user in (2, 3, 4, 5, category)
    ]
    pairs = collect_sorted_rows(
        audiences.find_similar_categories(
            make_dataframe(
                spark, "user_visits", identical_audience_rows + similar_audience_rows
            )
        )
    )
    assert [row[:2] for row in pairs] == [
        *combinations(range(1, 201), 2),
        *combinations(range(1001, 1301), 2),
    ]


def test_price_quantiles_are_within_rank_error_tolerance(spark, large_tables):
    query = f"SELECT province_id, list(price ORDER BY price) FROM {sql.SENT_ORDERS} GROUP BY 1"
    prices = dict(fetch_exact_rows(large_tables, query))
    quantiles = collect_sorted_rows(approx_price_quantiles(spark, large_tables))
    assert [row[:2] for row in quantiles] == [
        (province, p) for province in sorted(prices) for p in (50, 90, 99)
    ]
    for province, percentile, count, price in quantiles:
        assert count == len(prices[province]) and price in prices[province]
        assert (
            bisect_left(prices[province], price) <= (percentile / 100 + 0.005) * count
        )
        assert (
            bisect_right(prices[province], price) >= (percentile / 100 - 0.005) * count
        )


def test_heavy_hitter_counts_are_within_error_bounds(spark, large_tables):
    counts = dict(fetch_exact_rows(large_tables, STREAM_RUNNING_WORD_COUNT_SQL))
    total = sum(counts.values())
    heavy_hitters = collect_sorted_rows(stream_approx_heavy_words(spark, large_tables))
    assert {word for word, count in counts.items() if count >= total / 1000} <= {
        row[0] for row in heavy_hitters
    }
    for word, estimate, total_words in heavy_hitters:
        assert total_words == total and counts[word] >= total / 2000
        assert 0 <= counts[word] - estimate <= total / 4000


def test_hourly_sample_is_exact_deterministic_and_unbiased_by_session_length(spark):
    start_times = (
        {f"early{n}": n for n in range(2000)}
        | {f"late{n}": 3600 + n for n in range(101)}
        | {"lone": 7200}
    )
    rows = [
        make_action(start + 4000 * step, session)
        for session, start in start_times.items()
        for step in range(1 + start % 2 * 3)
    ]
    visits = make_dataframe(
        spark,
        "user_visits",
        rows + [make_action(0, "null"), make_action(0, "untimed", action_time="")],
    )

    sample = collect_sorted_rows(sessions.sample_by_hour(visits, share=0.07, seed=1))
    quotas = {
        ("2017-10-16_00", 2000): 140,
        ("2017-10-16_01", 101): 8,
        ("2017-10-16_02", 1): 1,
    }
    expected_ranks = [
        (hour, n + 1, size)
        for (hour, size), quota in quotas.items()
        for n in range(quota)
    ]
    assert [row[:3] for row in sample] == expected_ranks
    assert len({row[3] for row in sample}) == len(sample)
    assert all(
        int(hour[-2:]) == start_times[session] // 3600 for hour, _, _, session in sample
    )
    assert 50 <= Counter(start_times[row[3]] % 2 for row in sample)[1] <= 99

    assert (
        collect_sorted_rows(
            sessions.sample_by_hour(
                visits.union(visits).repartition(3), share=0.07, seed=1
            )
        )
        == sample
    )
    assert (
        collect_sorted_rows(sessions.sample_by_hour(visits, share=0.07, seed=2))
        != sample
    )


def test_filter_by_sessions_keeps_all_rows_of_sampled_sessions(spark):
    visits = make_dataframe(
        spark,
        "user_visits",
        [
            make_action(0, "a"),
            make_action(0, "a"),
            make_action(0, "a", action_time=""),
            make_action(0, "b"),
        ],
    )
    sampled_sessions = spark.sql("SELECT 'a' AS session_id")
    assert collect_sorted_rows(
        sessions.filter_by_sessions(visits, sampled_sessions)
    ) == collect_sorted_rows(visits.filter("session_id = 'a'"))
