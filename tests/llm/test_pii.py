"""Tests for PII detection and redaction. All addresses, numbers and account names are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.pii import find_personal_data, redact
from shoptide.llm.pii_formats import find_pii_spans
from tests.llm.corpus import collect_by_doc_id, documents_from_texts

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PII_FRAGMENTS = [
    "a@b.c",
    "_",
    "@",
    ".",
    " ",
    "-",
    "+1",
    "(20)",
    "0",
    "256",
    "1.2.3",
    "4111 1111 1111 1111",
    "5550100",
    "é",
]


def is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn = sum(
        [digit, 2 * digit - 9 * (digit > 4)][index % 2]
        for index, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    return {
        "email": True,
        "card": 13 <= len(digits) <= 19 and luhn % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(PII_FRAGMENTS), max_size=12).map("".join))
def test_pii_spans_match_reference_regexes(text):
    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    assert list(find_pii_spans(text)) == [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_pathological_near_matches_produce_no_spans(spark):
    texts = [
        "a" * 300_000 + "@",
        "7" * 300_000,
        "1.1.1." + "9" * 10_000,
        "a." * 100_000 + "1",
        "a@" * 100_000,
    ]
    assert all(
        row["spans"] == []
        for row in collect_by_doc_id(
            find_personal_data(documents_from_texts(spark, texts))
        ).values()
    )


def test_span_offsets_are_correct_across_slices_of_large_batch(spark):
    texts = [f"{'é' * (20_000 + n)} me@example.org" for n in range(120)]
    results = collect_by_doc_id(
        find_personal_data(documents_from_texts(spark, texts)).drop("text")
    )
    assert [[span["start"] for span in results[n]["spans"]] for n in range(120)] == [
        [20_001 + n] for n in range(120)
    ]


def test_pattern_bootstrapping_finds_unseen_identifiers_over_two_iterations(
    spark, no_broadcast
):
    handles = [f"handle_{n}" for n in range(20)]
    texts = [
        *[f"Please contact me at user{n}@example.org today" for n in range(300)],
        *[f"Please contact me at {handle} today" for handle in handles],
        *[f"Login: {handle}" for handle in handles],
        *[f"Order part-{n}-b was shipped" for n in range(9)],
        *["Order user1@example.org was shipped"] * 50,
        "😀 Login: zoë_1987.",
        "I met handle_3 at 10.0.0.1",
    ]
    redacted = collect_by_doc_id(
        redact(find_personal_data(documents_from_texts(spark, texts)))
    )
    assert [redacted[doc_id]["text"] for doc_id in (0, 300, 340, 399, 400)] == [
        "Please contact me at [EMAIL] today",
        "Please contact me at [IDENTIFIER] today",
        "Order part-0-b was shipped",
        "😀 Login: [IDENTIFIER].",
        "I met [IDENTIFIER] at [IP]",
    ]


def test_custom_seeds_bootstrap_patterns_and_overlapping_spans_are_redacted_once(spark):
    texts = [*[f'secret = "k3y-{n:04d}"' for n in range(8)], "+4222222222222 or", None]
    seeds = spark.range(7).selectExpr("format_string('k3y-%04d', id) AS instance")
    results = collect_by_doc_id(
        redact(find_personal_data(documents_from_texts(spark, texts), seeds))
    )
    assert [results[doc_id]["text"] for doc_id in (7, 8, 9)] == [
        'secret = "[IDENTIFIER]"',
        "[PHONE] or",
        None,
    ]
    assert [span["kind"] for span in results[8]["spans"]] == ["phone", "card"]


def test_hex_keys_bootstrap_detection_of_other_key_formats(spark):
    texts = [
        *[f"api_key: {'ab' * 16}{n}" for n in range(9)],
        "API_KEY: Zx9-not-hex",
        "order Zx8-not-hex",
    ]
    results = collect_by_doc_id(
        redact(find_personal_data(documents_from_texts(spark, texts)))
    )
    assert [results[doc_id]["text"] for doc_id in (9, 10)] == [
        "API_KEY: [IDENTIFIER]",
        "order Zx8-not-hex",
    ]
