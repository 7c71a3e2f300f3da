"""Test that topic model fitting has bounded shuffle size and gives the same results across block sizes."""

import random

import pytest

from shoptide.models import topics
from tests.effort import measured
from tests.support import make_dataframe, make_message, collect_sorted_rows


def test_iterations_shuffle_words_per_block_not_per_occurrence(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(6)
    # Each synthetic message has 20 words sampled from one of two topic vocabularies.
    texts = [
        " ".join(f"s{n % 2}w{word}" for word in rng.sample(range(30), 20))
        for n in range(2000)
    ]
    messages = make_dataframe(
        spark,
        "text_messages",
        [make_message(n, 0, text) for n, text in enumerate(texts)],
    )
    with measured(spark, tmp_path) as metrics:
        baseline_rows = collect_sorted_rows(topics.assign_topics(messages, topics=2))
    assert 0 < metrics.shuffled_rows < 20 * len(texts)

    monkeypatch.setattr(topics, "_USES_PER_BLOCK", 10_000)
    small_block_rows = collect_sorted_rows(topics.assign_topics(messages, topics=2))
    assert [row[:2] for row in small_block_rows] == [row[:2] for row in baseline_rows]
    assert [row[2] for row in small_block_rows] == pytest.approx(
        [row[2] for row in baseline_rows]
    )
