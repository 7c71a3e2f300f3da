"""Test every report and the pipeline against edge-case rows, conflicting column names and empty tables."""

import hashlib
import zlib
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shoptide.llm import reports
from tests.llm.corpus import (
    BENCHMARK,
    DOCUMENTS,
    LABELS,
    EDGE_CASE_TEXTS,
    random_text,
    table,
)

CONFLICTING_COLUMN_NAMES = "size score kept doc spans matches n_words held_out epoch shard position count key _salt a.b".split()
# Synthetic test data: an insult, an email address and a leaked benchmark item.
TOXIC_TEXTS = {
    doc_id: f"{random_text(doc_id, 20)} nitwit" for doc_id in range(100, 130)
}
CLEAN_TEXTS = {doc_id: random_text(doc_id, 30) for doc_id in range(200, 290)}
SAMPLE_TEXT = f"{random_text(1, 12)} é me@example.org"
ROWS = [
    *[(doc_id, text, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    *[
        (doc_id, text, "en", f"src{doc_id % 2}")
        for doc_id, text in (TOXIC_TEXTS | CLEAN_TEXTS).items()
    ],
    (50, SAMPLE_TEXT, "en", "src0"),
    *[(51, "a repeated row", "en", "src1")] * 2,
    (51, "a repeated id", None, "src1"),
    (None, "a missing id", "en", None),
    (300, random_text(200, 29), "en", "src0"),
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


EXPECTED_SAMPLE_VALUES = {
    reports.source_mix: {"size": 14, "taken": 42},
    reports.benchmark_overlap: {
        "n_words": 16,
        "n_hit": 12,
        "n_items": 2,
        "items_sha256": digest("10,9"),
    },
    reports.document_languages: {
        "held_out": zlib.crc32(b"50") % 4 == 2,
        "lang_pred": "en",
    },
    reports.shard_assignment: {
        "size": len(SAMPLE_TEXT) + 2,
        "text_crc32": zlib.crc32(SAMPLE_TEXT.encode()),
        "law": "bytes",
    },
    reports.deduplicated_lines: {"text": SAMPLE_TEXT, "n_removed_lines": 0},
    reports.quality_verdicts: {
        "n_words": 14,
        "word_chars": len(SAMPLE_TEXT) - 13,
        "base_failed": False,
        "kept": True,
    },
    reports.language_model_scores: {
        "held_out": zlib.crc32(b"50") % 5 == 1,
        "n_tokens": 15,
    },
    reports.personal_data: {
        "n_email": 1,
        "base_sha256": digest(f"email:{len(SAMPLE_TEXT) - 14}:{len(SAMPLE_TEXT)}"),
    },
    reports.near_duplicates: {"n_shingles": 10, "component_id": 50, "kept": True},
    reports.toxicity_scores: {"held_out": zlib.crc32(b"50") % 5 == 0, "predicted": 0},
}
parametrize_reports = pytest.mark.parametrize(
    "report", EXPECTED_SAMPLE_VALUES, ids=lambda report: report.__name__
)


def write_corpus(
    data_dir: Path, rows: list[tuple], labels: list[tuple], benchmark_rows: list[tuple]
) -> str:
    docs = table(DOCUMENTS, rows)
    for name in CONFLICTING_COLUMN_NAMES:
        docs = docs.append_column(name, pa.repeat("extra", len(docs)))
    tables = {
        "documents": docs,
        "labels": table(LABELS, labels),
        "benchmark": table(BENCHMARK, benchmark_rows),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    labels = [
        (doc_id, 1, int(doc_id in TOXIC_TEXTS))
        for doc_id in [*TOXIC_TEXTS, *CLEAN_TEXTS, 0, 1, 6, 7, None]
    ]
    benchmark_rows = [
        (9, random_text(1, 12)),
        (10, random_text(1, 11)),
        (None, None),
        (11, ""),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        ROWS,
        [*labels, (50, None, None)],
        benchmark_rows,
    )


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), [], [], [])


@parametrize_reports
def test_report_returns_one_result_per_input_row(spark, odd_corpus, report):
    rows = report(spark, odd_corpus).toArrow().to_pylist()
    assert Counter(row["doc_id"] for row in rows) == Counter(row[0] for row in ROWS)
    [sample_row] = [row for row in rows if row["doc_id"] == 50]
    assert {
        name: sample_row[name] for name in EXPECTED_SAMPLE_VALUES[report]
    } == EXPECTED_SAMPLE_VALUES[report]


@parametrize_reports
def test_report_returns_no_rows_for_empty_tables(spark, empty_corpus, report):
    assert report(spark, empty_corpus).collect() == []


def test_each_stage_transforms_output_of_previous_stage(spark, odd_corpus, tmp_path):
    docs = spark.read.parquet(f"{odd_corpus}/documents.parquet")
    input_dtypes, id_counts, dropped_ids = (
        docs.dtypes,
        Counter(row[0] for row in ROWS),
        {},
    )
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        stage(spark, docs, odd_corpus).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        previous_counts, id_counts = id_counts, Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
        dropped_ids[name] = set(previous_counts - id_counts)
    assert [
        dropped_ids[name]
        for name in ("toxicity", "near_duplicates", "decontamination", "sharding")
    ] == [
        set(TOXIC_TEXTS),
        {51, 300},
        {50},
        set(),
    ]
    assert dropped_ids["mixing"] >= {0, 1, 2} and {
        id_counts[doc_id] for doc_id in CLEAN_TEXTS
    } == {3}


def test_pipeline_runs_on_empty_tables(spark, empty_corpus):
    result = corpus_pipeline.run(spark, empty_corpus)
    assert result.collect() == [] and dict(result.dtypes)["shard"] == "int"
