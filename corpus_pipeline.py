"""Build training shards from raw documents: toxicity filtering, deduplication, decontamination, mixing and sharding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the ``documents``, ``labels`` and
``benchmark`` tables. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shoptide.llm import (
    decontamination,
    mixing,
    near_duplicates,
    reports,
    sharding,
    toxicity,
)
from shoptide.llm.scratch import Scratch, materialize_table
from shoptide.session import build_session
from shoptide.sources.tables import load_with_inferred_schema
from shoptide.workspace import run_folder, unique_name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop those it flags. No-op if there are no labels."""
    return toxicity.drop_toxic(docs, reports.build_toxicity_model(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Documents with no words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return decontamination.decontaminate(
        docs, load_with_inferred_schema(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat, truncate or drop documents to meet each source's word budget. Documents with no words are dropped."""
    epoch_col = unique_name("epoch")
    mixed_df = mixing.mix(docs, reports.MIXTURE_CONFIG, epoch_col).drop(epoch_col)
    return mixed_df.withColumn("n_chars", length("text").cast("bigint"))


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including repeats, a position in one of eight shards of roughly equal byte size."""
    return sharding.assign_shards(
        docs, reports.SHARD_COUNT, run_folder(spark, "slot_maps")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each output to shared storage for the next stage to read."""
    docs = load_with_inferred_schema(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Scratch(spark, "corpus_stages") as scratch:
        for _, stage in intermediate_stages:
            previous_docs, docs = docs, scratch.store(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return materialize_table(
            final_stage(spark, docs, sf_dir), run_folder(spark, "corpus")
        )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder of the documents, labels and benchmark tables",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    sharding.write_shards(run(build_session("corpus-pipeline"), args.data), args.output)


if __name__ == "__main__":
    main()
