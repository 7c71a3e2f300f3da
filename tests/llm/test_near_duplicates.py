import itertools
import random

import numpy as np
import pytest

from shoptide.llm import near_duplicates
from shoptide.llm.minhash import CirculantMinHash
from shoptide.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    documents_from_texts,
    random_text,
    extract_words,
)
from tests.support import collect_sorted_rows


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    tokenized = [extract_words(ascii_lower(text)) for text in texts]
    shingles = [
        {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        for words in tokenized
    ]
    group_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingles), 2):
        if (
            left
            and group_ids[i] != group_ids[j]
            and 100 * len(left & right) >= 75 * len(left | right)
        ):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
    return [
        (i, len(shingles[i]), group_ids[i], group_ids[i] == i)
        for i in range(len(texts))
    ]


@pytest.mark.parametrize("common", [100, 500, 900])
def test_signature_agreement_approximates_jaccard_similarity(common):
    hashes = np.random.default_rng(0).integers(2**64, size=2000, dtype=np.uint64)
    minhash = CirculantMinHash()
    agreement = np.mean(
        minhash.signature(hashes[:1000])
        == minhash.signature(hashes[1000 - common : 2000 - common])
    )
    assert agreement == pytest.approx(common / (2000 - common), abs=0.08)


def test_groups_match_brute_force_pairwise_comparison(spark, no_broadcast):
    threshold_cases = [
        random_text(1, 44),
        random_text(1, 34),
        random_text(2, 45),
        random_text(2, 34),
    ]
    edit_chain = list(
        itertools.accumulate(
            range(12),
            lambda text, seed: apply_random_edits(text, 2, seed),
            initial=random_text(3, 100),
        )
    )
    variants = [
        apply_random_edits(random_text(4, 120), 1 + seed % 4, seed)
        for seed in range(150)
    ]
    shared_prefix_texts = [
        f"{random_text(5, 60)} {random_text(100 + seed, 4 + seed % 30)}"
        for seed in range(100)
    ]
    texts = [
        *threshold_cases,
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\nB",
        "b a",
        *[random_text(6, 9)] * 90,
    ]
    assert collect_sorted_rows(
        near_duplicate_groups(documents_from_texts(spark, texts))
    ) == brute_force_duplicate_groups(texts)


def test_finds_all_near_duplicates_in_oversized_bucket(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FIRST_PIVOTS", 2)
    monkeypatch.setattr(near_duplicates, "_SHINGLES_PER_TILE", 200)
    constant_minhash_cls = type(
        "Blind", (CirculantMinHash,), {"signature": lambda self, members: np.zeros(1)}
    )
    texts = [random_text(seed, length) for seed in range(15) for length in (50, 48)]
    groups_df = near_duplicate_groups(
        documents_from_texts(spark, texts),
        minhash=constant_minhash_cls(bands=1, rows=1),
    )
    assert collect_sorted_rows(groups_df) == brute_force_duplicate_groups(texts)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = [
        (2, random_text(1, 50)),
        (2, random_text(1, 50)),
        (3, random_text(1, 49)),
        (None, random_text(1, 50)),
        (3, "other"),
        (4, None),
    ]
    deduped_df = drop_near_duplicates(
        make_documents(spark, [*rows, (5, None), (None, "alone")])
    ).select("doc_id", "text")
    assert collect_sorted_rows(deduped_df) == [
        (None, "alone"),
        (2, random_text(1, 50)),
        (3, "other"),
        (4, None),
        (5, None),
    ]
