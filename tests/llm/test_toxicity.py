"""Tests for toxicity detection. All abusive sentences are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.fuzzy_lexicon import FuzzyLexicon, Term
from shoptide.llm.reports import toxicity_scores
from shoptide.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from shoptide.sources.tables import load_with_inferred_schema
from tests.llm.corpus import (
    LABELS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents_from_texts,
    random_text,
    table,
)

INSULTS = ["nitwit", "blockhead", "dolt", "trottel{}"]
word_strategy = st.text("abé", min_size=1, max_size=7)


def distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.builds(Term, word_strategy, st.booleans(), st.integers(0, 2)), max_size=5
    ),
    st.lists(st.text("abéz")),
)
def test_fuzzy_lexicon_matches_terms_within_max_edit_distance(terms, words):
    matches = FuzzyLexicon(terms).matches(pa.array(words, pa.string()))
    for index, word in enumerate(words):
        prefix_ends = [
            range(len(word) + 1) if term.is_stem else [len(word)] for term in terms
        ]
        edits = [
            min(distance(term.text, word[:end]) for end in ends)
            for term, ends in zip(terms, prefix_ends)
        ]
        assert matches.get(index, []) == [
            (n, edits[n]) for n, term in enumerate(terms) if edits[n] <= term.max_edits
        ]


@pytest.fixture(scope="module")
def model(spark):
    toxic = [
        f"{random_text(n, 15)} {INSULTS[n % 4].format(chr(97 + n % 26))} {random_text(-n, 9)}"
        for n in range(240)
    ]
    duplicates = [f"{random_text(7, 80)} nitwit rareword edit{n}" for n in range(60)]
    clean = [
        f"{random_text(1000 + n, 30)} {'bolt' if n % 2 else ''}" for n in range(700)
    ]
    labels = table(LABELS, [(n, None, int(n < 300)) for n in range(1000)])
    return train_toxicity_model(
        documents_from_texts(spark, toxic + duplicates + clean),
        spark.createDataFrame(labels),
    )


def test_lexicon_learns_injected_words_and_stem_but_ignores_duplicated_text(model):
    assert {(term.text, term.is_stem, term.max_edits) for term in model.terms} == {
        ("nitwit", False, 1),
        ("blockhead", False, 2),
        ("dolt", False, 0),
        ("trottel", True, 1),
    }


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    expected = {
        "What a NITWIT.": (1, ["plain"]),
        "what a nitw1t": (1, ["plain"]),
        "such a bl*ckhead": (1, ["plain"]),
        "you are a blokhead": (1, ["addressed"]),
        "lauter Trottelchen": (1, ["plain"]),
        "a colt and a bolt": (0, []),
        'Él comentó: "you are a nitwit" and left': (0, ["quoted"]),
        "the word blockhead is old": (0, ["reported"]),
        '"fine" nitwit "fine"': (1, ["plain"]),
        **dict.fromkeys(EDGE_CASE_TEXTS, (0, [])),
    }
    docs = documents_from_texts(spark, list(expected))
    results = collect_by_doc_id(score_toxicity(docs, model)).values()
    assert {
        row["text"]: (row["predicted"], [hit["context"] for hit in row["hits"]])
        for row in results
    } == expected
    assert sorted(collect_by_doc_id(drop_toxic(docs, model))) == [
        row["doc_id"] for row in results if not row["predicted"]
    ]


def test_held_out_precision_and_recall(spark, large_tables):
    labels = load_with_inferred_schema(spark, large_tables, "labels")
    held_out = (
        toxicity_scores(spark, large_tables)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    true_positives = sum(row.toxic and row.predicted for row in held_out)
    # About 1 in 15 texts labelled toxic is pure noise with no abusive word to detect, which limits recall.
    assert true_positives >= 0.9 * sum(row.toxic for row in held_out) > 0
    assert true_positives >= 0.95 * sum(row.predicted for row in held_out)
