import itertools
import random

from hypothesis import given, settings
from hypothesis import strategies as st

from shoptide.llm.line_dedup import remove_repeated_blocks
from shoptide.llm.patience import align
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    documents_from_texts,
    random_text,
)
from tests.support import collect_sorted_rows


def lines(*seeds: int) -> str:
    """Generate one line per seed, sized so that three lines reach the minimum block length but two do not."""
    return "\n".join(random_text(seed, 9)[:40].strip() for seed in seeds)


def brute_force_deduplicate(texts: list[str]) -> list[str]:
    """Remove duplicate blocks by comparing every line range in each text with all ranges in earlier texts."""
    seen, cleaned = set(), []
    for text in texts:
        nonblank = [
            (line_no, line.strip())
            for line_no, line in enumerate(text.split("\n"))
            if line.strip()
        ]
        blocks = [
            tuple(zip(*nonblank[start:end]))
            for start, end in itertools.combinations(range(len(nonblank) + 1), 2)
        ]
        removed = set()
        for line_numbers, content in blocks:
            if content in seen and (
                sum(map(len, content)) >= 100 or len(content) == len(nonblank)
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
        seen.update(content for _, content in blocks)
        cleaned.append(
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if line_no not in removed
            )
        )
    return cleaned


def run_line_dedup(spark, texts: list[str], **options: int) -> list[str]:
    results = collect_by_doc_id(
        remove_repeated_blocks(documents_from_texts(spark, texts), **options)
    )
    return [results[doc_id]["text"] for doc_id in range(len(texts))]


@settings(deadline=None, database=None)
@given(st.text("abcde", max_size=25), st.text("abcde", max_size=25))
def test_alignment_is_strictly_increasing_with_no_common_items_in_gaps(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    boundaries = [(-1, -1), *pairs, (len(left), len(right))]
    for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:]):
        assert (
            i < next_i
            and j < next_j
            and not set(left[i + 1 : next_i]) & set(right[j + 1 : next_j])
        )


def test_alignment_prefers_unique_anchors_over_longer_runs_of_repeated_items():
    assert align("1U---2", "3---U4") == [(1, 4)]


def test_removes_duplicate_blocks_from_later_documents_only(spark, no_broadcast):
    cases = [
        (lines(1, 2, 3, 4, 5, 6, 7), lines(1, 2, 3, 4, 5, 6, 7)),
        (lines(20, 2, 3, 4, 21), lines(20, 21)),
        (lines(22, 2, 3, 23, 4, 5), lines(22, 2, 3, 23, 4, 5)),
        (lines(5, 6, 7, 24, 1, 2, 3), lines(24)),
        (f"{lines(25, 1)} \r\n\n\t{lines(2, 3, 26)}", lines(25, 26)),
        (lines(1, 3, 5, 7), lines(1, 3, 5, 7)),
        (lines(1, 2, 3, 4, 5, 6, 7), ""),
        *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS),
    ]
    results = collect_by_doc_id(
        remove_repeated_blocks(documents_from_texts(spark, [text for text, _ in cases]))
    )
    assert [results[doc_id]["text"] for doc_id in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert results[1]["removed_blocks"] == [
        {"first_line": 1, "last_line": 3, "kept_in": 0}
    ]
    assert [results[doc_id]["n_removed_lines"] for doc_id in range(8)] == [
        0,
        3,
        0,
        6,
        4,
        0,
        7,
        0,
    ]


def test_keeps_block_of_frequent_lines_in_first_document_only(spark):
    rows = [(doc_id, lines(100 + doc_id, 1, 2, 3)) for doc_id in range(200)]
    cleaned = remove_repeated_blocks(
        make_documents(spark, [*rows, rows[0], (None, lines(1, 2, 3))]),
        rare_documents=5,
    )
    assert collect_sorted_rows(
        cleaned.filter("n_removed_lines != 3").select("doc_id", "text")
    ) == [rows[0], rows[0]]


def test_removes_duplicate_block_whose_lines_first_appeared_separately(spark):
    long_line = random_text(4, 30)
    originals = [lines(1), lines(2), lines(3), long_line, lines(10, 1, 2, 3)]
    copies = [
        lines(1, 2, 3, 11),
        lines(1, 2, 3, 12, 1, 2, 3),
        f"{long_line}\n{lines(1)}",
        f"{long_line}\n{lines(1, 13)}",
    ]
    expected = [*originals, lines(11), lines(12), lines(1), lines(13)]
    assert (
        run_line_dedup(spark, originals + copies)
        == brute_force_deduplicate(originals + copies)
        == expected
    )


def test_dedup_matches_brute_force_on_random_texts(spark):
    rng = random.Random(0)
    line_pool = [
        "",
        *(
            letter * size
            for letter, size in zip("abcdefgh", (1, 10, 30, 40, 50, 50, 99, 100))
        ),
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, f"own {doc_id}"], k=rng.randrange(14)))
        for doc_id in range(300)
    ]
    assert run_line_dedup(spark, texts) == brute_force_deduplicate(texts)


def test_removes_short_duplicate_block_only_when_it_is_the_whole_text(spark):
    retained = [
        lines(1),
        lines(2),
        lines(10, 1, 2, 11),
        lines(2, 1),
        lines(1, 2, 12),
        lines(13, 1),
        lines(1, 1),
    ]
    copies = [lines(1), lines(1, 2), lines(2, 1), f" {lines(2)}\n\n{lines(1)}\r"]
    assert run_line_dedup(spark, [*retained, *copies], rare_documents=1) == [
        *retained,
        "",
        "",
        "",
        "",
    ]
