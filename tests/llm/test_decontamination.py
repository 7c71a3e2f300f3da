import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.decontamination import BLOCK_BYTES, decontaminate, find_overlaps
from shoptide.llm.suffix_array import SEPARATOR, SuffixArray
from tests.llm.corpus import (
    BENCHMARK,
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents_from_texts,
    random_text,
    table,
    extract_words,
)
from tests.support import get_query_plan

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK_ITEMS = [
    (10, random_text(1, 30)),
    (9, random_text(1, 12)),
    (9, random_text(1, 12)),
    (3, "学校, 😀!"),
    (4, None),
    (5, "?"),
    (6, "la " * 11),
]
TEXTS = [
    f"Él dijo: «  {random_text(1, 25).upper().replace(' ', '; ')} » {random_text(2, 5)}",
    random_text(1, 9),
    f"{random_text(1, 10)} gap {random_text(1, 30)}",
    *EDGE_CASE_TEXTS[:-2],
    "la " * 40,
]


def maximal_matches(
    doc: list, item: list, min_length: int
) -> set[tuple[int, int, int]]:
    matches = set()
    for i in range(len(doc)):
        for j in range(len(item)):
            length = 0
            while doc[i + length :][:1] == item[j + length :][:1] != []:
                length += 1
            if length >= min(min_length, len(item)) and not (
                i and j and doc[i - 1] == item[j - 1]
            ):
                matches.add((i, j, length))
    return matches


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(SEPARATOR, 2), max_size=60),
    st.lists(st.integers(0, 2), min_size=3, max_size=12),
)
def test_suffix_array_finds_all_maximal_matches(shard, item):
    starts = np.arange(len(item) - 2)
    matches = SuffixArray(np.array([*shard, SEPARATOR])).maximal_matches(
        np.array([*item, SEPARATOR]), starts, 0 * starts + 3
    )
    assert sorted(map(tuple, matches.T.tolist())) == sorted(
        maximal_matches(shard, item, 3)
    )


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 100])
def test_overlaps_match_brute_force_reference(spark, block_bytes):
    benchmark = spark.createDataFrame(table(BENCHMARK, BENCHMARK_ITEMS))
    results = collect_by_doc_id(
        find_overlaps(
            documents_from_texts(spark, TEXTS), benchmark, block_bytes=block_bytes
        )
    )
    for doc_id, text in enumerate(TEXTS):
        words, matches = (
            extract_words(ascii_lower(text), WORD_PATTERN),
            results[doc_id]["matches"],
        )
        expected = {
            (str(item_id), *match)
            for item_id, item in BENCHMARK_ITEMS
            for match in maximal_matches(
                words, extract_words(ascii_lower(item), WORD_PATTERN), 10
            )
        }
        assert sorted(
            (m["item_id"], m["first_word"], m["item_word"], m["length"])
            for m in matches
        ) == sorted(expected)
        assert results[doc_id]["n_words"] == len(words)
        assert results[doc_id]["n_hit"] == len(
            {start + n for _, start, _, length in expected for n in range(length)}
        )
        for match in matches:
            matched_words = extract_words(
                ascii_lower(text[match["start"] : match["end"]]), WORD_PATTERN
            )
            assert matched_words == words[match["first_word"] :][: match["length"]]


def test_drops_only_contaminated_documents_without_shuffle(spark):
    clean_docs = decontaminate(
        documents_from_texts(spark, TEXTS),
        spark.createDataFrame(table(BENCHMARK, BENCHMARK_ITEMS)),
    )
    assert sorted(collect_by_doc_id(clean_docs)) == [1, 3, 4, 5, 6, 8]
    assert "Exchange" not in get_query_plan(clean_docs)
