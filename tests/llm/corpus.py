"""Small synthetic corpora for tests."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS = pa.schema({"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()})
BENCHMARK = pa.schema({"item_id": pa.int64(), "text": pa.string()})

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f ",
    "word",
    "ÉCOLE École école 学校 😀 a\x00b",
    "one two\none two\n\n \n \none two\r",
    "la " * 30_000,
    "x" * 100_000,
]


def table(schema: pa.Schema, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from tuples, filling missing trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(table(DOCUMENTS, rows))


def documents_from_texts(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return make_documents(spark, list(enumerate(texts)))


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in df.toArrow().to_pylist()}


def random_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def extract_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()
