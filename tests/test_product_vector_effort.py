"""Test that product similarity search has bounded shuffle size and gives the same results across block sizes."""

import random

from shoptide.models import product_vectors
from shoptide.models.product_vectors import learn_vectors, nearest_products
from tests.effort import measured
from tests.support import make_dataframe, collect_sorted_rows, make_action


def test_vectors_are_shuffled_per_block_not_per_neighbour(spark, tmp_path, monkeypatch):
    rng = random.Random(7)
    clicks = [
        make_action(
            step,
            f"s{session}",
            click_product_id=100 * (1 + session % 20) + rng.randrange(20),
        )
        for session in range(300)
        for step in range(8)
    ]
    visits = make_dataframe(spark, "user_visits", clicks)
    with measured(spark, tmp_path) as metrics:
        baseline_rows = collect_sorted_rows(
            nearest_products(learn_vectors(visits), orderings=3, block_rows=200)
        )
    assert 0 < metrics.shuffled_bytes < 2_000_000

    monkeypatch.setattr(product_vectors, "_PRODUCTS_PER_BLOCK", 150)
    monkeypatch.setattr(product_vectors, "_NEIGHBOURHOODS_PER_BLOCK", 100)
    monkeypatch.setattr(product_vectors, "_MEMBERS_AT_ONCE", 300)
    assert (
        collect_sorted_rows(
            nearest_products(learn_vectors(visits), orderings=3, block_rows=200)
        )
        == baseline_rows
    )
