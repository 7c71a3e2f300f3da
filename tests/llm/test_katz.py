import math
import random
from collections import Counter, defaultdict

import pytest

from shoptide.llm import katz
from shoptide.llm.katz import (
    good_turing_discounts,
    load_katz_model,
    score_texts,
    train_katz_model,
)
from tests.effort import measured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents_from_texts,
    extract_words,
)

START = "start mark"
END = "end mark"
UNKNOWN = "never seen"


def generate_skewed_text(seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"W{int(rng.paretovariate(0.5))}" for _ in range(rng.randrange(40)))


TRAINING_TEXTS = (
    [generate_skewed_text(seed) for seed in range(150)]
    + ["always together"] * 9
    + EDGE_CASE_TEXTS[:6]
)


def ngrams(text: str | None, n: int) -> list[tuple]:
    tokens = [START] * (n - 1) + extract_words(ascii_lower(text)) + [END]
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


class ReferenceKatzModel:
    """In-memory reference implementation of the standard Katz backoff recursion."""

    def __init__(self, texts: list[str | None], order: int) -> None:
        self.followers = defaultdict(dict)
        self.ratios = []
        for n in range(1, order + 1):
            counts = Counter(ngram for text in texts for ngram in ngrams(text, n))
            self.ratios.append(good_turing_discounts(Counter(counts.values())))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count

    def probability(self, context: tuple, token: str) -> float:
        counts = self.followers.get(context)
        if not counts:
            return self.probability(context[1:], token)
        discounted_counts = {
            word: count * self.ratios[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = sum(counts.values()) + (discounted_counts == counts)
        if token in discounted_counts:
            return discounted_counts[token] / total
        backoff_mass = 1 - sum(discounted_counts.values()) / total
        if not context:
            return backoff_mass
        unseen_mass = 1 - sum(
            self.probability(context[1:], word) for word in discounted_counts
        )
        return backoff_mass * self.probability(context[1:], token) / unseen_mass


def test_total_discount_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 50, 6: 35}
    ratios = good_turing_discounts(count_of_counts)
    assert sum(
        count * types * (1 - ratios[count]) for count, types in count_of_counts.items()
    ) == pytest.approx(1000)
    assert (
        set(good_turing_discounts({2: 7}))
        == set(good_turing_discounts({1: 1, 2: 9}))
        == {1.0}
    )


@pytest.mark.parametrize(
    "context", [(START, START), ("w1", "w2"), (UNKNOWN, "w1"), (START, "always")]
)
def test_reference_model_probabilities_sum_to_one(context):
    reference = ReferenceKatzModel(TRAINING_TEXTS, 3)
    assert sum(
        reference.probability(context, token)
        for token in [*reference.followers[()], UNKNOWN]
    ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_reference_model(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(katz, "BATCH_BYTES", 500)
    monkeypatch.setattr(katz, "_TOKENS_PER_BLOCK", 400)
    monkeypatch.setattr(katz, "_TOKENS_PER_PART", 150)
    train_katz_model(
        documents_from_texts(spark, TRAINING_TEXTS), f"{tmp_path}/model", order
    )
    texts = [generate_skewed_text(seed) for seed in range(145, 155)] + [
        "always apart",
        *EDGE_CASE_TEXTS[:6],
    ]
    results = collect_by_doc_id(
        score_texts(
            documents_from_texts(spark, texts),
            load_katz_model(spark, f"{tmp_path}/model"),
        )
    )

    reference = ReferenceKatzModel(TRAINING_TEXTS, order)
    counts = Counter(reference.followers[()])
    for doc_id, text in enumerate(texts):
        token_counts = [counts[token] for (token,) in ngrams(text, 1)]
        expected = {
            "doc_id": doc_id,
            "n_tokens": len(token_counts),
            "n_known": sum(map(bool, token_counts)),
            "base_score": sum(
                math.log10((c + 0.5) / (counts.total() + 0.5 * (len(counts) + 1)))
                for c in token_counts
            ),
            "score": sum(
                math.log10(reference.probability(ngram[:-1], ngram[-1]))
                for ngram in ngrams(text, order)
            ),
        }
        assert results[doc_id] == pytest.approx(expected, rel=1e-9)


def test_multi_pass_training_produces_complete_queryable_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(katz, "_TOKENS_PER_PASS", 2000)
    model = train_katz_model(
        documents_from_texts(spark, TRAINING_TEXTS), f"{tmp_path}/model"
    )
    bigrams, contexts = (
        spark.read.parquet(f"{model.folder}/{name}")
        for name in ("ngrams_2", "contexts_2")
    )
    assert bigrams.drop("turn").dtypes == [
        ("w1", "bigint"),
        ("w2", "bigint"),
        ("count", "bigint"),
    ]
    assert contexts.drop("turn").dtypes == [
        ("w1", "bigint"),
        ("total", "bigint"),
        ("backoff", "double"),
    ]
    bigram_rows = bigrams.collect()
    counts = Counter(ngram for text in TRAINING_TEXTS for ngram in ngrams(text, 2))
    assert {row["turn"] for row in bigram_rows} == {0, 1}
    assert sorted(row["count"] for row in bigram_rows) == sorted(counts.values())

    reference = ReferenceKatzModel(TRAINING_TEXTS, 2)
    results = collect_by_doc_id(
        score_texts(documents_from_texts(spark, TRAINING_TEXTS), model)
    )
    expected = [
        sum(math.log10(reference.probability((a,), b)) for a, b in ngrams(text, 2))
        for text in TRAINING_TEXTS
    ]
    assert [
        results[doc_id]["score"] for doc_id in range(len(TRAINING_TEXTS))
    ] == pytest.approx(expected, rel=1e-9)


def test_scoring_batches_lookup_results_by_block_before_shuffle(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(200)) for _ in range(100)]
    docs = documents_from_texts(spark, texts).coalesce(1)
    model = train_katz_model(docs, f"{tmp_path}/model")
    with measured(spark, tmp_path) as metrics:
        scores = score_texts(docs, model)
    assert scores.filter("n_known = 201").count() == len(texts)
    # Each side of the join shuffles one row per bigram. Regrouping the results by block must not add a third.
    assert (
        0
        < metrics.shuffled_rows
        < 2.5 * len({bigram for text in texts for bigram in ngrams(text, 2)})
    )


def test_document_ngrams_are_not_shuffled_row_by_row(spark, tmp_path):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randrange(200)}" for _ in range(200)) for _ in range(100)]
    docs = documents_from_texts(spark, texts).coalesce(1)
    bigrams = {bigram for text in texts for bigram in ngrams(text, 2)}
    with measured(spark, tmp_path) as metrics:
        scores = score_texts(docs, train_katz_model(docs, f"{tmp_path}/model"))
    assert scores.filter("n_known = 201").count() == len(texts)
    # Only model rows are shuffled: once to compute context backoff weights, and once for the lookup.
    assert 0 < metrics.shuffled_rows < 2.5 * len(bigrams)


def test_scoring_and_training_can_use_different_pass_counts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(katz, "BATCH_BYTES", 500)
    monkeypatch.setattr(katz, "_TOKENS_PER_BLOCK", 400)
    monkeypatch.setattr(katz, "_TOKENS_PER_PASS", 2000)
    model = train_katz_model(
        documents_from_texts(spark, TRAINING_TEXTS), f"{tmp_path}/model"
    )
    # The long texts produce blocks that contain only unseen bigrams.
    texts = [" ".join(f"new{i}" for i in range(900))] * 2 + TRAINING_TEXTS
    results = collect_by_doc_id(score_texts(documents_from_texts(spark, texts), model))
    assert (
        model.passes,
        katz._lookup_pass_count(sum(row["n_tokens"] for row in results.values()), 2),
    ) == (2, 3)

    reference = ReferenceKatzModel(TRAINING_TEXTS, 2)
    expected = [
        sum(math.log10(reference.probability((a,), b)) for a, b in ngrams(text, 2))
        for text in texts
    ]
    assert [results[doc_id]["score"] for doc_id in range(len(texts))] == pytest.approx(
        expected, rel=1e-9
    )
