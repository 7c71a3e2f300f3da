import re
from collections import Counter

import numpy as np
import pandas as pd

from shoptide.llm.decision_list import learn_decision_list
from shoptide.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    text_statistics,
)
from shoptide.sources.tables import load_with_inferred_schema
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents_from_texts,
    random_text,
    extract_words,
)


def compute_reference_statistics(text: str | None) -> dict:
    words = extract_words(text)
    lines = [line for line in (text or "").split("\n") if extract_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def test_statistics_match_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e",
        "a b c d e <#> A b c d e",
        *[random_text(n, 60, 3) for n in range(20)],
    ]
    results = collect_by_doc_id(text_statistics(documents_from_texts(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert compute_reference_statistics(text).items() <= results[doc_id].items()


def test_known_rules_are_recovered_from_noisy_labels_and_run_in_spark(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((4000, 3)), columns=["a", "b", "noise"])
    true_labels = (
        (features.a > 0.8) | ((features.a <= 0.3) & (features.b > 0.6))
    ).to_numpy()
    model = learn_decision_list(
        features[:3000], true_labels[:3000] ^ (rng.random(3000) < 0.03)
    )
    assert sum(len(rule.conditions) for rule in model.rules[:2]) <= 4

    held_out = spark.createDataFrame(features[3000:].assign(truth=true_labels[3000:]))
    assert (
        held_out.where(
            model.first_match(held_out).isNotNull() == held_out.truth
        ).count()
        >= 980
    )


def test_learns_no_rules_from_single_class_or_constant_features():
    features = pd.DataFrame({"a": [1.0] * 12})
    for targets in ([True] * 12, [False] * 12, [True, False] * 6):
        assert learn_decision_list(features, np.array(targets)).rules == ()


def test_held_out_accuracy(spark, medium_tables):
    docs, labels = (
        load_with_inferred_schema(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs, labels.where("doc_id % 3 > 0"))
    held_out = (
        apply_quality_rules(docs, rules)
        .join(labels.where("doc_id % 3 = 0"), "doc_id")
        .collect()
    )
    assert (
        sum((row.rejected_by is None) == row.quality for row in held_out)
        >= 0.95 * len(held_out)
        > 0
    )
    assert all(
        row.kept == (not row.base_failed and row.rejected_by is None)
        for row in held_out
    )
