from collections import Counter

import pytest

from shoptide.llm.mixing import (
    MixtureConfig,
    allocate_word_budget,
    mix,
    weights_by_name,
    round_robin_weights,
)
from shoptide.session import session_settings
from tests.llm.corpus import make_documents, random_text, extract_words
from tests.support import get_query_plan, collect_sorted_rows

RECIPE = MixtureConfig(round_robin_weights([5, 2, 1]))
SOURCE_DOC_COUNTS = {"Z": 2, "a": 9, "b": 200, "c": 25, "é": 30, None: 40}
ROWS = [
    (doc_id, random_text(doc_id, 1 + doc_id % 37), None, source)
    for doc_id, source in enumerate(
        source for source, count in SOURCE_DOC_COUNTS.items() for _ in range(count)
    )
]


def compute_reference_targets(sizes: dict, weights: dict) -> dict:
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        rate = (sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source: 3 * sizes[source]
            for source in uncapped
            if rate * weights[source] > 3 * sizes[source]
        }
        if not over_cap:
            return capped | {source: rate * weights[source] for source in uncapped}
        capped |= over_cap


def test_each_source_meets_its_target_after_redistributing_excess_budget(spark):
    rows = allocate_word_budget(
        make_documents(spark, ROWS + ROWS[-3:]), RECIPE
    ).collect()
    sizes, allocated_words = Counter(), Counter()
    for row in rows:
        assert (
            row.size == len(extract_words(row.text)) and 0 <= row.taken <= 3 * row.size
        )
        sizes[row.source] += row.size
        allocated_words[row.source] += row.taken
    targets = compute_reference_targets(
        sizes, dict(zip(SOURCE_DOC_COUNTS, [5, 2, 1, 5, 2, 1]))
    )
    assert {row.source: row.source_size for row in rows} == sizes
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert allocated_words == pytest.approx(targets, abs=0.5)
    assert (
        max(Counter(row.source for row in rows if row.taken % row.size).values()) == 1
    )


def test_mix_matches_word_allocation_regardless_of_partitioning(spark, no_broadcast):
    expected = dict(
        collect_sorted_rows(
            allocate_word_budget(make_documents(spark, ROWS), RECIPE)
            .filter("taken > 0")
            .select("doc_id", "taken")
        )
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        mixed_df = mix(make_documents(spark, ROWS[::-1]).repartition(5), RECIPE)
        word_counts = Counter()
        for row in mixed_df.collect():
            assert ROWS[row.doc_id][1].startswith(row.text)
            word_counts[row.doc_id] += len(extract_words(row.text))
    assert word_counts == expected


def test_plan_shuffles_texts_once_and_has_no_python_udfs(spark, no_broadcast):
    plan = get_query_plan(mix(make_documents(spark, ROWS), RECIPE))
    assert plan.count("- Exchange ") == 2 and "Python" not in plan


def test_excludes_sources_with_no_weight_or_no_words(spark):
    rows = [
        (1, " a  b\tc d ", None, "x"),
        (2, "e f", None, "y"),
        (3, None, None, None),
        (None, " ", None, None),
    ]
    config = MixtureConfig(weights_by_name({"x": 1, None: 9}))
    assert collect_sorted_rows(
        mix(make_documents(spark, rows), config).select("epoch", "text")
    ) == [(0, " a  b\tc d "), (1, " a  b")]
