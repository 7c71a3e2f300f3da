"""Compare pattern mining results with brute-force enumeration."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, concat_ws, lit

from shoptide.operators.baskets import (
    find_frequent_itemsets,
    find_association_rules,
    support_threshold,
)
from shoptide.operators.click_paths import frequent_paths
from tests.support import make_dataframe, collect_sorted_rows, make_action


def test_support_thresholds_are_exact():
    assert support_threshold(100, 3, 0.07) == 7
    assert support_threshold(4001, 3, 0.001) == 5
    assert support_threshold(0, 3, 0.001) == 3


@pytest.mark.parametrize("giant_from", [1000, 3])
def test_frequent_itemsets_match_brute_force(spark, monkeypatch, giant_from):
    monkeypatch.setattr("shoptide.operators.baskets._GIANT_FAMILY", giant_from)
    rng = random.Random(2)
    baskets = [rng.choices(range(-2, 12), k=rng.randint(1, 8)) for _ in range(80)]
    counts = Counter(
        ",".join(map(str, itemset))
        for basket in baskets
        for size in range(1, 5)
        for itemset in combinations(sorted(set(basket)), size)
    )
    visits = make_dataframe(
        spark,
        "user_visits",
        [make_action(order=",".join(map(str, basket))) for basket in baskets],
    )
    actual = find_frequent_itemsets(visits, min_share=0.05).select(
        "category_ids", "basket_count"
    )
    assert dict(collect_sorted_rows(actual)) == {
        itemset: count for itemset, count in counts.items() if count >= 4
    }


def test_large_basket_of_frequent_categories_is_counted_without_pair_explosion(spark):
    large_basket = spark.range(1).select(
        lit(",".join(map(str, range(60_000)))).alias("order_category_ids")
    )
    pair_baskets = spark.range(0, 60_000, 2).select(concat_ws(",", "id", col("id") + 1))
    rules = find_association_rules(
        large_basket.union(pair_baskets).union(pair_baskets)
    ).select("category_a", "category_b", "basket_count")
    assert collect_sorted_rows(rules) == [
        (category, category + 1, 3) for category in range(0, 60_000, 2)
    ]


@pytest.mark.parametrize("rows_per_tile", [128, 2])
def test_frequent_paths_match_brute_force(spark, monkeypatch, rows_per_tile):
    monkeypatch.setattr("shoptide.operators.skew._ROWS_PER_TILE", rows_per_tile)
    rng = random.Random(3)
    sessions = [
        [(rng.randrange(6), rng.randint(1, 5)) for _ in range(rng.randint(1, 9))]
        for _ in range(40)
    ]
    counts = Counter()
    for clicks in sessions:
        counts.update(
            {
                ">".join(str(category) for _, category in path)
                for length in (2, 3)
                for path in combinations(sorted(clicks), length)
                if len({second for second, _ in path}) == length
            }
        )
    rows = [
        make_action(second, f"s{n}", click=category)
        for n, clicks in enumerate(sessions)
        for second, category in clicks
    ]
    actual = frequent_paths(make_dataframe(spark, "user_visits", rows)).select(
        "category_path", "session_count"
    )
    assert dict(collect_sorted_rows(actual)) == {
        path: count for path, count in counts.items() if count >= 3
    }
