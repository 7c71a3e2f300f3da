from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, when

from shoptide.llm.sampling import bounded_sample, labelled_sample
from shoptide.llm.scratch import Scratch
from tests.llm.corpus import LABELS, make_documents, table
from tests.support import collect_sorted_rows


def test_each_stratum_approaches_its_budget_without_exceeding_it(spark):
    df = spark.range(30_000).withColumn(
        "kind", when(col("id") < 20, None).otherwise("common")
    )
    sample_df = bounded_sample(df, col("id"), lit(10), 40_000, col("kind"))
    counts = dict(sample_df.groupBy("kind").count().collect())
    assert counts[None] == 20 and 1900 <= counts["common"] <= 2000


def test_excludes_examples_with_missing_or_conflicting_labels(spark):
    docs = make_documents(
        spark, [(1, "b"), (1, "a"), (2, "c"), (3, "d"), (None, "e"), (4, None)]
    )
    rows = [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0), (9, 1)]
    labels = spark.createDataFrame(table(LABELS, rows))
    assert collect_sorted_rows(labelled_sample(docs, labels, "quality", 10)) == [
        (1, True, "a"),
        (4, False, None),
    ]


def test_scratch_tables_are_deleted_on_release_and_on_failure(spark):
    with pytest.raises(ZeroDivisionError), Scratch(spark, "trial") as scratch:
        tables = [scratch.store(spark.range(3)) for _ in range(2)]
        files = [Path(df.inputFiles()[0].removeprefix("file:")) for df in tables]
        scratch.release(tables[0])
        assert [file.exists() for file in files] == [False, True]
        raise ZeroDivisionError
    assert not files[1].exists()
