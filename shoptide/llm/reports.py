"""Reports that run the corpus operators with production settings. Each takes ``(spark, data_dir)``.

``data_dir`` holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic) and
``benchmark`` (item_id, text) as Parquet. Each report reads all documents and returns one row per document.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
    zeroifnull,
)

from shoptide.llm import (
    decontamination,
    katz,
    language_id,
    line_dedup,
    mixing,
    pii,
    quality,
    sharding,
    toxicity,
)
from shoptide.llm.near_duplicates import near_duplicate_groups
from shoptide.llm.pii_formats import FORMATS
from shoptide.sources.tables import load_with_inferred_schema
from shoptide.workspace import run_folder

MIXTURE_CONFIG = mixing.MixtureConfig(
    mixing.round_robin_weights([5, 2, 1]), scale=1.0, max_epochs=3
)
SHARD_COUNT = 8


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mixture with round-robin source weights 5, 2, 1."""
    allocated = mixing.allocate_word_budget(
        _load_documents(spark, data_dir), MIXTURE_CONFIG
    )
    return allocated.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that match the benchmark verbatim, and summarise the matched items."""
    overlaps = decontamination.find_overlaps(
        _load_documents(spark, data_dir),
        load_with_inferred_schema(spark, data_dir, "benchmark"),
    )
    item_ids = array_sort(array_distinct("matches.item_id"))
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("bigint").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        zeroifnull(array_max("matches.length")).alias("longest_match"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    docs = _load_documents(spark, data_dir).withColumn("held_out", _in_fold(2, of=4))
    model = language_id.train_language_model(docs.filter(~col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of eight shards of near-equal byte size. ``slot`` is its position in the shard."""
    sharded = sharding.assign_shards(
        _load_documents(spark, data_dir).withColumn(
            "text_crc32", zeroifnull(crc32(col("text").cast("binary")))
        ),
        SHARD_COUNT,
        run_folder(spark, "slot_maps"),
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that occur in an earlier document. Return the cleaned text and the removed blocks."""
    cleaned = line_dedup.remove_repeated_blocks(_load_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_removed_lines", "removed_blocks")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and the learned quality rules."""
    docs = _load_documents(spark, data_dir)
    rules = quality.learn_quality_rules(
        docs, load_with_inferred_schema(spark, data_dir, "labels")
    )
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality.apply_quality_rules(docs, rules).select(
        "doc_id", *stat_cols, "base_failed", "kept", "rejected_by"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability and perplexity under a Katz model trained with 20% held out."""
    docs = _load_documents(spark, data_dir)
    held_out = _in_fold(1, of=5)
    model = katz.train_katz_model(
        docs.filter(~held_out), run_folder(spark, "katz_model")
    )
    return katz.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the known formats."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_spans, kinds))
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in FORMATS
        ],
        sha2(format_spans(*FORMATS), 256).alias("base_sha256"),
        format_spans(*FORMATS, pii.DISCOVERED_KIND).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates using five-word shingles and a Jaccard threshold of 0.75, flagging the first in each group."""
    return near_duplicate_groups(_load_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using a model trained with 20% of the labels held out."""
    scored = toxicity.score_toxicity(
        _load_documents(spark, data_dir), build_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def build_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labelled documents, holding out 20% for evaluation."""
    labels = load_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_in_fold(0, of=5)
    )
    return toxicity.train_toxicity_model(_load_documents(spark, data_dir), labels)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_with_inferred_schema(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document is in ``fold``, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
